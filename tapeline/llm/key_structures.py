"""Parsers that distinguish private keys and signed tokens from other high-entropy data."""

import base64
import binascii
import json
import re

# The sequence of DER field tags for each private-key encoding.
_RSA_FIELDS = re.compile(rb"\x02{9}\x30?")
_DSA_FIELDS = re.compile(rb"\x02{6}")
_EC_FIELDS = re.compile(rb"\x02\x04\xa0?\xa1?")
_PKCS8_FIELDS = re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?")
_ENCRYPTED_PKCS8_FIELDS = re.compile(rb"\x30\x04")
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MIN_KEY_BYTES = 16
_MAX_NESTING_DEPTH = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

_OPENPGP_SECRET_KEY = 5
# OpenPGP public-key fields by algorithm: RSA, Elgamal, DSA, ECDH, ECDSA and EdDSA. A number is
# prefixed with its length in bits, and a string with its length in bytes.
_OPENPGP_FIELDS = {
    **dict.fromkeys((1, 2, 3), ("number",) * 2),
    16: ("number",) * 3,
    17: ("number",) * 4,
    18: ("string", "number", "string"),
    **dict.fromkeys((19, 22), ("string", "number")),
}
# How the secret key material is stored: unencrypted, or password-protected in one of three ways.
_OPENPGP_PROTECTION = {
    0: "openpgp_key",
    **dict.fromkeys((253, 254, 255), "encrypted_key"),
}

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if it is invalid."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key that all of ``data`` encodes, or None (e.g. a public key)."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data)
        return (
            _detect_openpgp_kind(data)
            if data[:1] >= b"\x80"
            else _detect_der_kind(data)
        )
    except ValueError:
        return None


def is_signed_token(token: str) -> bool:
    """Check a three-part JWT for a header, claims and a valid signature length for its ``alg``."""
    header, claims, signature = map(decode_base64, token.split("."))
    try:
        header, claims = json.loads(header.decode()), json.loads(claims.decode())
    except (ValueError, RecursionError):
        return False
    if not isinstance(header, dict) or not isinstance(claims, dict):
        return False
    return len(signature) in _SIGNATURE_BYTES.get(str(header.get("alg")), ())


def _detect_der_kind(data: bytes) -> str | None:
    [(tag, body)] = _parse_der_fields(data)
    if tag != _SEQUENCE:
        return None
    fields = _parse_der_fields(body)
    tags = bytes(tag for tag, _ in fields)
    values = [value for _, value in fields]
    if max(map(len, values), default=0) < _MIN_KEY_BYTES:
        return None
    if _ENCRYPTED_PKCS8_FIELDS.fullmatch(tags):
        return (
            "encrypted_key"
            if _parse_algorithm_oid(values[0]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if values[0] not in (b"\0", b"\1"):
        return None
    if _PKCS8_FIELDS.fullmatch(tags):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_fields(values[2])) == 1
            else None
        )
    layouts = {"rsa_key": _RSA_FIELDS, "dsa_key": _DSA_FIELDS, "ec_key": _EC_FIELDS}
    return next(
        (kind for kind, layout in layouts.items() if layout.fullmatch(tags)), None
    )


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, object_id), *_ = _parse_der_fields(identifier)
    return object_id if tag == _OBJECT_ID else b""


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse ``data`` into ``(tag, value)`` fields, validating lengths at every nesting level."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("Nested deeper than any key")
    fields, position = [], 0
    while position < len(data):
        tag, length = data[position : position + 2]
        position += 2
        if length & 0x80:
            length_bytes = data[position : position + (length & 0x7F)]
            position += length & 0x7F
            length = int.from_bytes(length_bytes)
            if length < 0x80 or length_bytes[0] == 0:
                raise ValueError("A length is not in its shortest form")
        value = data[position : position + length]
        position += length
        if position > len(data):
            raise ValueError("A field runs past its parent")
        if tag & _CONSTRUCTED:
            _parse_der_fields(value, depth + 1)
        fields.append((tag, value))
    return fields


def _detect_openpgp_kind(data: bytes) -> str | None:
    (tag, body), *_ = _parse_openpgp_packets(data)
    version, *_, algorithm = body[:6]
    if tag != _OPENPGP_SECRET_KEY or version != 4 or algorithm not in _OPENPGP_FIELDS:
        return None
    position = 6
    for field in _OPENPGP_FIELDS[algorithm]:
        first, second = body[position : position + 2]
        position += (
            1 + first if field == "string" else 2 + (256 * first + second + 7) // 8
        )
    if len(body) - position <= _MIN_KEY_BYTES:
        return None
    return _OPENPGP_PROTECTION.get(body[position])


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into ``(tag, body)`` packets, in the old or new packet format."""
    packets, position = [], 0
    while position < len(data):
        header, first, second = data[position : position + 3]
        if header < 0x80:
            raise ValueError("A packet does not begin where the last one ends")
        if header < 0xC0:
            start = position + 1 + 2 ** (header & 3)
            length = int.from_bytes(data[position + 1 : start])
        elif first < 192:
            start, length = position + 2, first
        elif first < 224:
            start = position + 3
            length = 256 * (first - 192) + second + 192
        elif first == 255:
            start = position + 6
            length = int.from_bytes(data[position + 2 : position + 6])
        else:
            raise ValueError("The packets of a key do not come in parts")
        position = start + length
        if position > len(data):
            raise ValueError("A packet runs past the end")
        packets.append(
            (
                header >> 2 & 0x0F if header < 0xC0 else header & 0x3F,
                data[start:position],
            )
        )
    return packets


def _detect_openssh_kind(data: bytes) -> str | None:
    (cipher, _, _), rest = _parse_ssh_strings(data.removeprefix(_OPENSSH_MAGIC), 3)
    (public, private), trailing_bytes = _parse_ssh_strings(rest[4:], 2)
    [key_type], _ = _parse_ssh_strings(public, 1)
    if int.from_bytes(rest[:4]) != 1 or not key_type:
        return None
    if cipher != b"none":
        return "encrypted_key"
    # An unencrypted private section starts with two equal check integers, then repeats the key type.
    is_valid = private[:4] == private[4:8] and _parse_ssh_strings(private[8:], 1)[
        0
    ] == [key_type]
    return "openssh_key" if is_valid and not trailing_bytes else None


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read ``count`` strings with 32-bit length prefixes; return them and the remaining bytes."""
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("A string runs past its parent")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data
