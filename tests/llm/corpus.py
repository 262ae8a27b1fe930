"""Synthetic test documents: prose generated from syllables, low-quality text and edge-case rows."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ing wh sh ly".split(),
    "de": "en er ch sch ein ung keit ge be tz pf ü ö".split(),
    "fr": "é è ou ai eau eux que ment elle oi tre ç le".split(),
    "es": "ción os as ñ ado ez ll rr ue ie mente ja co".split(),
}

# Internal column names and aliases, used to check that input columns with these names do not affect an operator.
COLLIDING_COLUMNS = [
    "Text_Hash",
    "fact",
    "document",
    "lines",
    "covered",
    "draw",
    "place",
    "row",
    "state",
    "odd.`name",
]


class TextGenerator(Random):
    def words(self, num_words: int, lang: str = "en") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.choice([1, 1, 2, 3, 3, 4])))
            for _ in range(num_words)
        ]

    def prose(self, num_words: int = 120, lang: str = "en") -> str:
        words = self.words(num_words, lang)
        sentences = [
            " ".join(words[start : start + 12]).capitalize() + "."
            for start in range(0, num_words, 12)
        ]
        return "".join(sentence + self.choice("  \n") for sentence in sentences).strip()

    def junk(self, kind: int, num_words: int = 120) -> str:
        words = self.words(num_words)
        return [
            " ".join(word + self.choice("#*$%&") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(word * 2 for word in words),
            " ".join(word for word in words[:4] for _ in range(num_words // 4)),
        ][kind % 4]

    def edited[T](
        self, items: Iterable[T], num_edits: int, vocabulary: list[T]
    ) -> list[T]:
        """Return a copy of `items` with `num_edits` random substitutions, insertions or deletions."""
        items = list(items)
        for _ in range(num_edits):
            pos = self.randrange(len(items) + 1)
            num_removed, num_added = self.choice([(1, 1), (0, 1), (1, 0)])
            items[pos : pos + num_removed] = self.choices(vocabulary, k=num_added)
        return items


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text and word, a duplicate row and two texts sharing an id."""
    generator = TextGenerator(0)
    duplicate_text = generator.prose()
    return [
        (None, None),
        (None, generator.prose()),
        (-5, generator.prose()),
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\n\n"),
        (4, "12 + 3 = 15"),
        (5, "Ø 日本語 😀 e\u0301 İ\x00\x1c\x85\xa0\u2028end"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generator.prose()),
        (7, generator.prose()),
        (8, generator.prose(60_000)),
        (2**62, "x" * 100_000),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, with null `lang` and `source`."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )


def with_colliding_columns(docs_df: DataFrame, *output_cols: str) -> DataFrame:
    """Add a column with the literal 'mine' for each name in `COLLIDING_COLUMNS` and `output_cols`."""
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *output_cols])
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def levenshtein(pattern, text, anywhere: bool = False) -> int:
    """Compute edit distance by dynamic programming. With `anywhere`, use the closest substring of `text`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
