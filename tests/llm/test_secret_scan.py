"""Tests for secret scanning and redaction. All credentials are synthetic."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote

import pytest
import zstandard

from innledger.llm import layers, queries, secret_scan
from tests.llm.support import make_documents, get_physical_plan, generate_text
from tests.support import tuples

SECRET = b"password = 'made-up-value'"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def scan_text(text):
    return [
        (kind, text[start:end])
        for kind, start, end in secret_scan.find_secrets(text.encode())
    ]


def reference_spans(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


@pytest.mark.parametrize(
    "text, hidden",
    [
        ("é token%3Dmade%2Dup&x", "made%2Dup"),
        ("token%25253Dmade%25252Dup x", "made%25252Dup"),
        (r"token\x3d\u{6d}adeup", r"\u{6d}adeup"),
        (r"{\"token\": \"madeup\"}", "madeup"),
        ("token=&quot;made&#x2d;up&quot;", "made&#x2d;up"),
        ("ｔｏ​ｋｅｎ＝ｍａｄｅｕｐ!", "ｍａｄｅｕｐ"),
        ("a=1&token+%3D+%27made%2Bup%27&b", "made%2Bup"),
        ("see /a/dG9rZW49bWFkZXVw", "bWFkZXVw"),
    ],
)
def test_maps_decoded_secret_to_source_span(text, hidden):
    assert scan_text(f"ü\n{text}\nmore") == [("decoded_assign", hidden)]


@pytest.mark.parametrize("squeeze", [gzip, zlib, bz2, lzma, zstandard])
def test_decodes_nested_encodings_recursively(squeeze):
    inner = base64.urlsafe_b64encode(
        squeeze.compress(quote(SECRET).encode() + b" " * 99)
    )
    blob = quote(
        base64.b64encode(gzip.compress(base64.encodebytes(inner), mtime=0)), safe=""
    )
    spans = scan_text(f"first {blob} and again {blob}")
    assert [kind for kind, _ in spans] == ["decoded_assign"] * 2
    assert {matched_text for _, matched_text in spans} == {blob.replace("%3D", "")}


def test_detects_secret_in_line_wrapped_base64():
    text = base64.encodebytes(b"." * 40 + SECRET).decode()
    ((kind, matched_text),) = scan_text(text)
    assert kind == "decoded_assign" and "\n" in matched_text


def test_detects_secret_in_line_wrapped_base64_inside_json_string():
    ((kind, matched_text),) = scan_text(
        json.dumps({"blob": base64.encodebytes(b"." * 51 + SECRET).decode()})
    )
    assert (
        kind == "decoded_assign"
        and base64.b64decode(f"{matched_text}==") == b"made-up-value"
    )


@pytest.mark.parametrize(
    "encoding", ["utf-16-le", "utf-16-be", "utf-16", "utf-32-le", "utf-32-be"]
)
def test_detects_secrets_in_utf16_and_utf32(encoding):
    blob = base64.b64encode(f"é {ACCESS_KEY}".encode(encoding)).decode()
    assert [kind for kind, _ in scan_text(f"run -encoded {blob}")] == ["decoded_access"]
    ((_, matched_text),) = scan_text(
        f"é {ACCESS_KEY} x".encode(encoding).decode("latin-1")
    )
    assert (
        matched_text.replace("\0", "") == ACCESS_KEY
        and "\0" not in matched_text[0] + matched_text[-1]
    )


def test_scans_every_zip_entry():
    with zipfile.ZipFile(
        zip_buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, content in {
            "a.txt": b"clean",
            "b.env": SECRET,
            "c": ACCESS_KEY.encode(),
        }.items():
            archive.writestr(name, content + b" " * 99)
    spans = scan_text(base64.b64encode(zip_buffer.getvalue()).decode())
    assert [kind for kind, _ in spans] == ["decoded_assign", "decoded_access"]
    assert scan_text(base64.b64encode(zip_buffer.getvalue()[:20]).decode()) == []


def test_reports_plaintext_secret_once_and_ignores_clean_text():
    assert scan_text(f"100%25 {ACCESS_KEY}") == [("access", ACCESS_KEY)]
    assert (
        scan_text(
            f"&nosuch; %zz {base64.b64encode(generate_text(1, 99).encode())} {generate_text(2, 999)}"
        )
        == []
    )


def test_plaintext_assignment_span_starts_at_keyword():
    value = "0f" * 12
    assert scan_text(f'é%20 my_Token = "{value}" secret=short') == [
        ("assign", f'Token = "{value}'),
        ("hex", value),
    ]


def test_terminates_on_stream_that_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(layers, "_inflate", lambda kind, stream, limit: bytes(stream))
    assert scan_text(base64.b64encode(gzip.compress(b"loop")).decode()) == []


def test_reports_decompression_bomb_as_unscanned():
    blob = base64.b64encode(zstandard.compress(bytes(200 << 20))).decode()
    assert ("unscanned", blob.rstrip("=")) in scan_text(blob)


def test_report_matches_reference_plaintext_scan(spark, tmp_path):
    fragments = ["token", "API_KEY", "ſecret", "=", ": ", '"', "é😀", "\n", "abc"]
    fragments += ["0f" * 6, "AKIA", "A7" * 4]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        f"{generate_text(1, 200_000)} token={'0f' * 12}",
        "token=token: madeup",
    ]
    rows = [(None, ACCESS_KEY), (0, texts[0]), *enumerate(texts)]
    make_documents(spark, rows, ["spans"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.document_secrets(spark, str(tmp_path))
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    for row, (expected_id, text) in zip(tuples(report_df), rows, strict=True):
        doc_id, *counts, digest, spans = row
        expected_spans = reference_spans(text)
        assert doc_id == expected_id and set(expected_spans) <= set(spans.split(","))
        kinds = [span.partition(":")[0] for span in expected_spans]
        assert counts == [kinds.count(kind) for kind in secret_scan.PLAINTEXT_KINDS]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()


def test_redaction_masks_only_secrets(spark):
    texts = [f"é token='{'0f' * 12}' and secret%3Dmadeup", ACCESS_KEY, "clean", None]
    docs_df = make_documents(spark, enumerate(texts)).selectExpr(
        "*", "CAST(5 AS long) AS n_chars"
    )
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and get_physical_plan(redacted_df).count("ArrowEvalPython") == 1
    )
    assert tuples(redacted_df) == [
        (0, "é token='[REDACTED]' and secret%3D[REDACTED]", 44),
        (1, "[REDACTED]", 10),
        (2, "clean", 5),
        (3, None, 5),
    ]
    assert secret_scan.redact_secrets(make_documents(spark, [])).collect() == []
