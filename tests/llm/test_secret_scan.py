"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import random
import textwrap
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapeline.llm.key_structures import detect_private_key_kind
from tapeline.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.brute_force import find_secrets_by_regex
from tests.llm.texts import edge_case_rows, generate_prose
from tests.rows import values

random_bytes = random.Random(1).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    octets = len(body).to_bytes((len(body).bit_length() + 7) // 8)
    length = (
        bytes([len(body)]) if len(body) < 128 else bytes([0x80 + len(octets)]) + octets
    )
    return bytes([tag]) + length + body


def numbers(count):
    return [encode_der(2, b"\1" + random_bytes(129)) for _ in range(count)]


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def make_openssh_key(cipher, private_section):
    public_key = encode_ssh_strings(b"ssh-ed25519", random_bytes(32))
    return (
        b"openssh-key-v1\0"
        + encode_ssh_strings(cipher, b"none", b"")
        + b"\0\0\0\1"
        + encode_ssh_strings(public_key, private_section)
    )


def encode_openpgp_packet(tag, body, old_framing=False):
    if old_framing:
        return bytes([0x81 | tag << 2]) + len(body).to_bytes(2) + body
    length = (
        bytes([len(body)])
        if len(body) < 192
        else (len(body) - 192 + 0xC000).to_bytes(2)
    )
    return bytes([0xC0 | tag]) + length + body


def random_mpi(size):
    return (8 * size).to_bytes(2) + b"\x80" + random_bytes(size - 1)


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    findings = [
        finding for finding in find_secrets(text) if finding.kind not in PATTERN_KINDS
    ]
    return [(kind, text[start:end]) for kind, start, end, _ in findings]


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
PGP_RSA = b"\4time\1" + random_mpi(256) + random_mpi(3)
PGP_EDDSA = b"\4time\x16\x09" + bytes.fromhex("2b06010401da470f01") + random_mpi(33)
PGP_USER_ID_PACKET = encode_openpgp_packet(13, b"Nobody <nobody@example.com>")
PRIVATE_KEYS = {
    "rsa_key": encode_der(0x30, encode_der(2, b"\0"), *numbers(8)),
    "dsa_key": encode_der(0x30, encode_der(2, b"\0"), *numbers(5)),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, random_bytes(64))
    ),
    "openssh_key": make_openssh_key(
        b"none", b"abcdabcd" + encode_ssh_strings(b"ssh-ed25519", random_bytes(64))
    ),
    "openpgp_key": encode_openpgp_packet(5, PGP_RSA + b"\0" + random_mpi(256))
    + PGP_USER_ID_PACKET,
}
NON_PRIVATE_KEYS = {
    "public key": encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(33))
    ),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, *numbers(2)),
        ED25519_ALGORITHM_ID,
        encode_der(3, random_bytes(64)),
    ),
    "cut short": PRIVATE_KEYS["rsa_key"][:-3],
    "trailing bytes": PRIVATE_KEYS["pkcs8_key"][:10]
    + b"\0"
    + PRIVATE_KEYS["pkcs8_key"][10:],
    "inner length": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, b"\x06\x09ab"),
    ),
    "check numbers": make_openssh_key(
        b"none", b"abcdefgh" + encode_ssh_strings(b"ssh-ed25519", random_bytes(64))
    ),
    "public packet": encode_openpgp_packet(6, PGP_RSA, old_framing=True)
    + PGP_USER_ID_PACKET,
    "no secret part": encode_openpgp_packet(5, PGP_RSA) + PGP_USER_ID_PACKET,
    "packet length": encode_openpgp_packet(5, PGP_RSA + b"\0" + random_mpi(256))[:-1],
    "encoded prose": generate_prose(1, 200).encode(),
    "random": random_bytes(300),
}


def encode_variants(data):
    encoded = base64.b64encode(data).decode()
    lines = textwrap.wrap(encoded, 64)
    wrapped = [line_break.join(lines) for line_break in ("\n", "\r\n    ", "\\n")]
    return [encoded, *wrapped, data.hex(), data.hex().upper()]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_private_keys_in_all_encodings(kind):
    for encoded in encode_variants(PRIVATE_KEYS[kind]):
        for prefix, suffix in [
            ("é \U0001f600 ", "\nand more"),
            ("-----BEGIN KEY-----\n", "\n-----END KEY-----"),
            ('"-----BEGIN KEY-----\\n', '\\n-----END KEY-----\\n"'),
            ("-----BEGIN KEY-----", "-----END KEY-----"),
        ]:
            assert find_confirmed_secrets(prefix + encoded + suffix) == [
                (kind, encoded)
            ]


@pytest.mark.parametrize(
    "between",
    [
        " ",
        "\n> ",
        "\n// ",
        "\n * ",
        "<br />\n",
        '\\n" +\n    "',
        "',\n'",
        "\\\\n",
        "\n\n",
    ],
)
def test_detects_armored_keys_with_any_line_separator(between):
    for name, data in (PRIVATE_KEYS | NON_PRIVATE_KEYS).items():
        body = between.join(textwrap.wrap(base64.b64encode(data).decode(), 64))
        text = between.join(
            ["é -----BEGIN KEY-----", body, "-----END KEY----- and more"]
        )
        assert find_confirmed_secrets(text * 2) == (
            [(name, body)] * 2 if name in PRIVATE_KEYS else []
        )


@pytest.mark.parametrize(
    ("cipher", "block_bytes", "size", "is_key"),
    [
        ("AES-128-CBC", 16, 608, True),
        ("AES-128-CBC", 16, 616, False),
        ("DES-EDE3-CBC", 8, 616, True),
    ],
)
def test_encrypted_pem_key_must_be_block_aligned(cipher, block_bytes, size, is_key):
    body = encode_variants(random_bytes(size))[1]
    header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{random_bytes(block_bytes).hex().upper()}"
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{header}\n\n{body}\n-----END RSA PRIVATE KEY-----"
    assert find_confirmed_secrets(text) == ([("encrypted_key", body)] if is_key else [])


@pytest.mark.parametrize("name", NON_PRIVATE_KEYS)
def test_non_private_keys_are_not_reported(name):
    assert not any(
        find_confirmed_secrets(encoded)
        for encoded in encode_variants(NON_PRIVATE_KEYS[name])
    )


@pytest.mark.parametrize("old_framing", [False, True])
@pytest.mark.parametrize("public_part", [PGP_RSA, PGP_EDDSA], ids=["rsa", "eddsa"])
def test_detects_openpgp_password_protection(public_part, old_framing):
    def detect_kind(s2k_usage):
        packet = encode_openpgp_packet(
            5, public_part + s2k_usage + random_mpi(32), old_framing
        )
        return detect_private_key_kind(packet + PGP_USER_ID_PACKET)

    assert [detect_kind(b"\0"), detect_kind(b"\xfe"), detect_kind(b"\x70")] == [
        "openpgp_key",
        "encrypted_key",
        None,
    ]


@pytest.mark.parametrize("name", ["ec_key", "certificate"])
def test_detects_keys_but_not_certificates_in_nested_base64_config(name):
    body = encode_variants((PRIVATE_KEYS | NON_PRIVATE_KEYS)[name])[1]
    text = f"-----BEGIN DATA-----\n{body}\n-----END DATA-----\n"
    for _ in range(2):
        encoded = base64.b64encode(text.encode()).decode()
        text = f"user:\n  client-key-data: {encoded}\n  name: zoë\n"
        assert find_confirmed_secrets(text) == (
            [(name, encoded)] if name in PRIVATE_KEYS else []
        )


def test_jwt_signature_length_must_match_header_algorithm():
    token = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header, size in [
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"algorithm": []}, 32),
    ]:
        assert not find_confirmed_secrets(make_jwt(header, size))


@settings(deadline=None)
@given(
    st.sampled_from(list(PRIVATE_KEYS.values())),
    st.integers(0, 40),
    st.binary(max_size=6),
)
def test_parsing_corrupt_keys_never_raises(key, offset, corrupt_bytes):
    detect_private_key_kind(
        key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
    )
    detect_private_key_kind(key[:offset] + corrupt_bytes)


FRAGMENTS = [
    *"\"' :=\néſ",
    "PassWord",
    "api_Key",
    "ecret",
    "token",
    "AKIA",
    "A1" * 4,
    "a0" * 8,
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_findings_match_regex_reference(text):
    assert find_secrets(text) == find_secrets_by_regex(text)


def test_short_value_suppresses_overlapping_keyword_match():
    text = "token=secret: 123456789"
    assert find_secrets(text) == find_secrets_by_regex(text) == []


def test_scans_full_text_of_every_row(documents):
    text_with_secret = generate_prose(1, 40_000) + " \U0001f600 Secret: " + "f" * 32
    rows = [
        *edge_case_rows(),
        (99, text_with_secret),
        (99, text_with_secret),
        (98, "AKIA" + "Z" * 12),
    ]
    actual = scan_secrets(documents(rows)).collect()
    assert Counter((row.doc_id, *row.findings) for row in actual) == Counter(
        (doc_id, *find_secrets_by_regex(text)) for doc_id, text in rows
    )
    assert scan_secrets(documents([])).isEmpty()


def test_redaction_merges_overlapping_findings_and_preserves_other_text(documents):
    docs_df = documents(
        [(1, f"é token = '{'a' * 40}' end"), (2, None), (3, "token: short")]
    )
    redacted_df = redact_secrets(
        docs_df.withColumn("n", lit(-1)), "#", length_column="n"
    )
    assert values(redacted_df, "doc_id", "text", "n") == [
        (1, "é token = '#' end", 17),
        (2, None, -1),
        (3, "token: short", -1),
    ]
