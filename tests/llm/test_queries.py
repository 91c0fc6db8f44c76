"""The corpus queries over small tables, against plain Python for the whole result."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from tests.llm.rows import documents, odd_texts, prose
from zonefare.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, labels and benchmark items of all kinds, and beside them the same tables without rows."""
    # Credentials and insults here are made up for the test.
    texts = odd_texts() + [f"{prose(n, 30)}{' grob' if n % 4 == 0 else ''}" for n in range(200)]
    texts += [f'api_key = "{"a1B2" * 5}" {"0af3" * 7} AKIA{"Z9" * 9}', prose(400, 40), prose(400, 40)]
    root = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(3 * n, n % 2, int(bool(text) and "grob" in text)) for n, text in enumerate(texts)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, prose(400, 40)), (2, None)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{root}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/none/{name}.parquet")
    return root, dict(enumerate(texts))


def test_secrets(spark, folder):
    root, texts = folder
    found = {r["doc_id"]: r for r in queries.secret_spans(spark, f"{root}/full").collect()}
    assert len(found) == len(texts)
    for n, text in texts.items():
        spans = []
        for kind, pattern, part, least in (
            ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"(AKIA[A-Z0-9]+)", 0, 20), ("hex", r"([0-9a-f]+)", 0, 24),
        ):
            spans += [(m.start(), len(spans), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[part]) >= least]
        row = found[3 * n]
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert row["base_sha256"] == hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()


def test_fingerprints(spark, folder):
    root, texts = folder
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, f"{root}/full").collect()}
    for n, text in texts.items():
        text, other = text or "", texts[(n - 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert found[3 * n]["n_chars"] == len(text) and found[3 * n]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages, queries.quality_scores])
def test_held_out_rows(spark, folder, query):
    root, texts = folder
    parts, at = (5, 0) if query is queries.quality_scores else (3, 1)
    rows = query(spark, f"{root}/full").collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {3 * n: zlib.crc32(str(3 * n).encode()) % parts == at for n in texts}
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_groups_mix_and_tokens(spark, folder):
    root, texts = folder
    groups = {r["doc_id"]: r["component_id"] for r in queries.document_groups(spark, f"{root}/full").collect()}
    last = 3 * max(texts)
    assert groups[last] == last - 3 and len(groups) == len(texts)
    mix = queries.source_mix(spark, f"{root}/full").collect()
    assert {r["doc_id"]: r["size"] for r in mix} == {3 * n: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for n, text in texts.items()}
    tokens = sorted(queries.document_tokens(spark, f"{root}/full").collect())
    assert [r["start"] for r in tokens[1:]] == [r["start"] + r["n_tokens"] for r in tokens[:-1]] and len(tokens) == len(texts)
    assert {r["doc_id"] for r in queries.benchmark_leaks(spark, f"{root}/full").collect()} == {last - 3, last}


@pytest.mark.parametrize("name", [
    "secret_spans", "toxicity_scores", "document_fingerprints", "source_mix", "texts_without_boilerplate", "shared_passages", "document_languages",
    "benchmark_leaks", "document_tokens", "document_groups", "phrase_collocations", "aligned_tokens", "quality_scores",
])
def test_no_rows_from_empty_tables(spark, folder, name):
    assert getattr(queries, name)(spark, f"{folder[0]}/none").count() == 0
