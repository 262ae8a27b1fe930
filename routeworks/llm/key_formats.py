"""Detect key material by its structure. Each parser returns the detected format, or None."""

import base64
import binascii
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# A sequence of less than 64 KiB whose first element is a version or an algorithm identifier.
_DER_HEADER_PATTERN = re.compile(
    rb"(?s)\x30(?:[\x00-\x7f]|\x81.|\x82..)(?:\x02\x01[\x00\x01]|\x30\x81?.\x06)"
)

# Signature sizes in bytes for the JSON Web Algorithms (RFC 7518, RFC 8037); RSA sizes depend on the key size.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": range(128, 1025)
    for scheme in ("RS", "PS")
    for bits in (256, 384, 512)
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. A trailing character that completes no byte is ignored."""
    unpadded = text.rstrip("=")
    unpadded = unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded
    return base64.urlsafe_b64decode(unpadded + "==")


def from_hex(text: str) -> bytes:
    return binascii.unhexlify(text[: len(text) // 2 * 2])


def has_key_header(data: bytes) -> bool:
    """Check whether a prefix of at least 15 bytes looks like a key header, so that the rest is worth decoding."""
    return data.startswith(_OPENSSH_MAGIC) or bool(_DER_HEADER_PATTERN.match(data))


def get_declared_size(data: bytes) -> int:
    """Return the minimum key size in bytes, based on the length fields in a prefix that passes `has_key_header`."""
    if data.startswith(_OPENSSH_MAGIC):
        return _get_openssh_size(data)
    n_length_bytes = data[1] & 0x7F if data[1] & 0x80 else 0
    return (
        2
        + n_length_bytes
        + (int.from_bytes(data[2 : 2 + n_length_bytes]) if n_length_bytes else data[1])
    )


def parse_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and byte length of the private key at the start of `data`, or None if there is none."""
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _parse_der_key(memoryview(data))
        )
    except (ValueError, IndexError):
        return None


def signed_token(text: str) -> str | None:
    """Return a JSON Web Token's algorithm if its header and claims parse and its signature has the expected size."""
    try:
        header, claims, signature = map(from_base64, text.split("."))
        algorithm = json.loads(header)["alg"]
        is_well_formed = (
            isinstance(json.loads(claims), dict)
            and len(signature) in _SIGNATURE_SIZES[algorithm]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    return algorithm if is_well_formed else None


def basic_credentials(text: str) -> str | None:
    """Return "basic" if a Basic authorization header value decodes to a printable username and password."""
    return "basic" if re.fullmatch(rb"[!-9;-~]+:[ -~]+", from_base64(text)) else None


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the DER element at the start of `data`."""
    length, start = data[1], 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[2:start])
        if length < 0x80 or not data[2]:
            raise ValueError("Not the shortest form of the length")
    if start + length > len(data):
        raise ValueError("The element is longer than what holds it")
    return data[0], data[start : start + length], start + length


def _parse_der_children(
    content: memoryview, depth: int = 0
) -> list[tuple[int, memoryview]]:
    """Parse `content` into (tag, value) pairs, checking recursively that elements fill their parent exactly."""
    if depth > _MAX_NESTING:
        raise ValueError("Nested deeper than any key")
    children = []
    while len(content):
        tag, value, end = _parse_der_element(content)
        if tag & _CONSTRUCTED:
            _parse_der_children(value, depth + 1)
        children.append((tag, value))
        content = content[end:]
    return children


def _parse_der_key(data: memoryview) -> tuple[str, int] | None:
    """Detect PKCS #1, DSA, SEC 1 and PKCS #8 keys. Certificates and public keys are not secret and are ignored."""
    tag, content, end = _parse_der_element(data)
    if tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_children(content))
    has_version = tags[0] == _INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "pkcs1", end
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa", end
    if has_version and tags[1] == _OCTET_STRING and len(values[1]) >= 20:
        return "sec1", end
    if (
        has_version
        and tags[1:3] == (_SEQUENCE, _OCTET_STRING)
        and values[1][0] == _OBJECT_ID
        and _parse_der_children(values[2])
    ):
        return "pkcs8", end
    if tags == (_SEQUENCE, _OCTET_STRING) and [
        tag for tag, _ in _parse_der_children(values[0])
    ] == [_OBJECT_ID, _SEQUENCE]:
        return "encrypted_pkcs8", end
    return None


def _parse_openssh_key(data: bytes) -> tuple[str, int] | None:
    return ("openssh", size) if (size := _get_openssh_size(data)) <= len(data) else None


def _get_openssh_size(data: bytes) -> int:
    """Compute the size in bytes of an OpenSSH key from its length prefixes.

    The magic bytes are followed by the cipher, KDF name, KDF options, key count, public keys and private section.
    A string beyond the end of `data` contributes only its four-byte length prefix.
    """

    def read_uint32(offset: int) -> int:
        return (
            int.from_bytes(data[offset : offset + 4]) if offset + 4 <= len(data) else 0
        )

    def skip_strings(offset: int, count: int) -> int:
        while count and offset < len(data):
            offset = offset + 4 + read_uint32(offset)
            count = count - 1
        return offset + 4 * count

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return skip_strings(offset + 4, read_uint32(offset) + 1)
