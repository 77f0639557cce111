from __future__ import annotations

import base64
import json

import pytest

from claimcheck.llm.secrets import find_secrets, mask_secrets, with_secrets


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + content


# every credential below is made up for the test
RSA = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([0xAA + k] * 60)) for k in range(1, 9)))
CURVE = der(0x30, der(2, b"\1") + der(4, bytes(range(32))))
PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{base64.encodebytes(RSA).decode()}-----END RSA PRIVATE KEY-----"
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + (
    b"\0\0\0\1" + b"".join(len(x).to_bytes(4, "big") + x for x in (bytes(range(51)), bytes(range(136)))))
SSH_TEXT, LINES = base64.b64encode(SSH).decode(), base64.encodebytes(RSA).decode().strip()
LOCKED = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0F" * 16 + "\n\n"
          + base64.encodebytes(bytes(range(7, 167))).decode() + "-----END RSA PRIVATE KEY-----")
FILE = base64.b64encode(f"# mine\n{PEM}\n".encode()).decode()
WHOLE = base64.b64encode(f"{PEM}\n".encode()).decode()
JWT = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
               for x in ({"alg": "HS256", "typ": "JWT"}, {"sub": "somebody"})) + ".c2lnbmVk"
FAKE = "eyJ" + "z" * 30 + ".b.c"


@pytest.mark.parametrize("text, want", [
    ("password = hunter22", [("assign", 0, 19)]),
    ("secret: token: abcdef", []),
    ("API_KEY='abc'", []),
    ("paſſword=abcdefg", []),
    ("AKIA" + "B" * 16 + " AKIA12", [("access", 0, 20)]),
    ("é " + "0a" * 12, [("hex", 2, 26)]),
    ("é token=\"" + "f" * 40 + '"', [("assign", 2, 49), ("hex", 9, 49)]),
    (PEM, [("key", 0, len(PEM))]),
    (PEM.replace("MII", "AII"), []),
    ("x " + base64.b64encode(CURVE).decode(), [("key", 2, 54)]),
    ("x " + base64.b64encode(CURVE[:-1] + b"aa").decode(), []),
    (RSA.hex().upper(), [("key", 0, 2 * len(RSA))]),
    (f"tls.key: {WHOLE}\nkind: x", [("key", 9, 9 + len(WHOLE))]),
    (f"x {FILE}", [("key", 2 + 7 * 4 // 3, 2 + len(FILE))]),
    (base64.encodebytes(PEM.encode()).decode(), [("key", 0, len(base64.encodebytes(PEM.encode())) - 1)]),
    (f"a {SSH_TEXT} b", [("key", 2, 2 + len(SSH_TEXT))]),
    (f"a {SSH_TEXT[:-40]} b", []),
    (f"Key\n{LINES}\nThen more text", [("key", 4, 4 + len(LINES))]),
    (LOCKED, [("key", 0, len(LOCKED))]),
    (LOCKED.replace("Bwg", "B"), []),
    ("\n".join(RSA.hex().upper()[i:i + 60] for i in range(0, 2 * len(RSA), 60)),
     [("key", 0, 2 * len(RSA) + 2 * len(RSA) // 60)]),
    (base64.b64encode(bytes(range(256)) * 9).decode(), []),
    (JWT, [("jwt", 0, len(JWT))]), (FAKE, []), ("", []),
])
def test_spans(text, want):
    assert find_secrets(text) == want


def test_columns(spark):
    rows = [(1, "token=abcdef12 end", 1), (2, None, 2), (3, "", 3), (3, "clean", 3), (None, f"a {JWT}", 4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets int")
    found = {r.text: [tuple(s) for s in r.secrets] for r in with_secrets(docs).collect()}
    assert found == {r[1]: find_secrets(r[1] or "") for r in rows}
    assert sorted(r.text or "" for r in mask_secrets(docs).collect()) == ["", "", "[assign] end", "a [jwt]", "clean"]
    assert mask_secrets(docs.limit(0)).count() == 0


def test_a_token_of_nested_brackets_is_none():
    """Made-up token whose body nests deeper than a JSON parser goes."""
    def part(text):
        return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")

    token = f'{part(json.dumps({"alg": "HS256"}))}.{part("[" * 100_000 + "]" * 100_000)}.x'
    assert not [s for s in find_secrets(f"see {token}") if s[0] == "jwt"]
