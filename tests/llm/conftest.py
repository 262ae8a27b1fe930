from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from routeworks.llm.documents import CORPUS_DEFAULTS
from routeworks.session import STARTUP_SETTINGS


@pytest.fixture(autouse=True)
def without_lasting_defaults() -> Iterator[None]:
    """Unset the config defaults that queries apply, which would otherwise truncate the plans later tests inspect."""
    yield
    if spark := SparkSession.getActiveSession():
        for key in CORPUS_DEFAULTS.keys() - STARTUP_SETTINGS.keys():
            spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(
            docs["doc_id"].to_pylist(),
            docs["text"].fill_null("").to_pylist(),
            strict=True,
        )
    )


@pytest.fixture(scope="session")
def sample_quality(sample_dir: str) -> dict[int, bool]:
    labels = pq.read_table(
        f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"]
    ).drop_null()
    return {label["doc_id"]: bool(label["quality"]) for label in labels.to_pylist()}
