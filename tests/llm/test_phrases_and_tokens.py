"""Collocations, aligned tokens and text quality against plain versions and held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from zonefare.llm import collocations, quality, token_alignment
from zonefare.llm.tables import frequency_marks, is_marked, occurrences
from zonefare.llm.words import slices


def phrases(rows, least, most):
    """The same result by counting every phrase of every piece."""
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            found[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    rows = []
    for lang, count in found.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i : i + k]]}
        best = []
        for p, a in kept.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, n, p.decode(), -a, left, right, words[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(best)[:most], 1)]
    return sorted(rows)


def test_collocations_match_plain_counts(spark):
    common = prose(3, 9).split()
    texts = odd_texts() + [f"{prose(n, 4)} {' '.join(common[n % 3 : n % 3 + 5])}{',' if n % 4 else ''} {common[8].upper()} of the\tIl é {common[n % 7]}" for n in range(160)]
    docs = documents(spark, [*texts, "so so so so so " * 20])
    found = collocations.collocations(docs, least=6, most=12)
    expected = phrases([(r["text"], r["lang"]) for r in docs.collect()], 6, 12)
    assert len(expected) > 15 and sorted(map(tuple, found.collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_frequent_keys_are_marked_from_four_bytes_each(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 64, 4000, dtype=np.uint64)
    parts = [rng.choice(keys[: 1000 * n], 6000) for n in (1, 2, 4)]
    found = [occurrences(part, 8) for part in parts]
    assert all(batch.column("places").values.nbytes <= 4 * len(part) for batch, part in zip(found, parts, strict=True))
    rows = spark.createDataFrame([tuple(row.values()) for batch in found for row in batch.to_pylist()], "part int, places array<int>")
    count = Counter(np.concatenate(parts).tolist())
    assert is_marked(frequency_marks(rows, 8), keys).tolist() == [count[key] >= 8 for key in keys.tolist()]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned(texts):
    """Groups, counts and links by comparing the byte range of every token with every other one."""
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    shown = token_alignment.PieceAligner(*files()).bytes_a
    found, in_texts = {}, Counter()
    for n, text in enumerate(texts):
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        own_a = [shown[x] for x in ids_a]
        own_b = [bytes([int(p[3:5], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode() for x in ids_b for p in [b.id_to_piece(x)]]
        if not text or not b"".join(own_a) == b"".join(own_b) == (" " + text).encode():
            found[n] = None
            continue
        ends_a, ends_b = ([0, *accumulate(map(len, own))] for own in (own_a, own_b))
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [",".join(map(str, ids_a[ends_a.index(s) : ends_a.index(e)])) + "|" + ",".join(map(str, ids_b[ends_b.index(s) : ends_b.index(e)])) for s, e in zip(cuts, cuts[1:])]
        links = [(ids_a[i], ids_b[j]) for i in range(len(ids_a)) for j in range(len(ids_b)) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        found[n] = (groups, len(ids_a), len(ids_b), links)
        in_texts.update(set(links))
    most = defaultdict(int)
    for (x, _), count in in_texts.items():
        most[x] = max(most[x], count)
    return {
        3 * n: ("", 0, 0, 0, 0, 0, 0) if own is None else (
            ";".join(own[0]), own[1], own[2], len(own[0]), len(own[3]), sum(in_texts[link] == most[link[0]] for link in own[3]), sum(in_texts[link] for link in own[3]))
        for n, own in found.items()
    }


@pytest.mark.parametrize("at_once", [4_000_000, 300])
def test_aligned_tokens_match_all_pairs(spark, at_once):
    texts = [text for text in odd_texts() if len(text or "") < 5000] + [
        "a   b  c  d", "   x", "don't  \n x", "<|endoftext|> a<|endoftext|>", "x ▁y", "\x00a b", "日本 語 é è", "<s> </s> <0x41>", " lead", "trail ", "́a", "\x1c \x1c b", "x　 　y"]
    found = token_alignment.align_tokens(documents(spark, texts), *files(), pairs_at_once=at_once).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == aligned(texts)


def test_aligned_tokens_of_long_and_no_texts(spark):
    docs = documents(spark, ["x" * 50_000, prose(2, 20_000)])
    long = token_alignment.align_tokens(docs, *files()).collect()
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] > 0 for r in long)
    assert token_alignment.align_tokens(docs.limit(0), *files()).count() == 0


def test_known_pieces_are_seldom_copied_as_more_are_learnt():
    aligner = token_alignment.PieceAligner(*files())
    places = []
    for n in range(60):
        aligner.pieces(next(slices(pa.array([" ".join(f"w{n}x{k}" for k in range(100))]))))
        places.append([values.ctypes.data for values in (aligner.links, aligner.first_link, aligner.counts[0])])
    assert len(aligner.keys) == 6000 and (np.diff(places, axis=0) != 0).sum(axis=0).max() < 10


def test_quality_of_held_out_texts(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held))
    rows = quality.score_quality(docs, model).join(labels.where(held), "doc_id").toPandas()
    good = rows["score"] >= 0.3
    assert good[rows["quality"] == 1].mean() > 0.98 and good[rows["quality"] == 0].mean() < 0.05
    odd = quality.score_quality(documents(spark, odd_texts()), model).toPandas()["score"]
    assert odd.between(0, 1).all() and odd[0] == odd[1] == odd[2] and odd[5] == odd[6]
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None
    assert set(quality.score_quality(documents(spark, odd_texts()), None).toPandas()["score"]) == {0.5}


def test_dual_descent_reaches_the_least_hinge_loss():
    rng = np.random.default_rng(2)
    x, penalty = rng.normal(size=(60, 5)), 0.5
    sign = np.where(x @ [1, -2, 0, 0.5, 1] + rng.normal(size=60) > 0, 1.0, -1.0)
    weights, intercept = quality.hinge_by_dual_descent([np.arange(5)] * 60, list(x), sign, 5, penalty, rounds=3000)
    loss = lambda w, b: (w @ w + b * b) / 2 + penalty * np.maximum(0, 1 - sign * (x @ w + b)).sum()
    least = loss(weights, intercept)
    assert all(loss(weights + step[:5], intercept + step[5]) > least - 1e-3 for step in rng.normal(scale=0.05, size=(2000, 6)))
