"""Corpus operators against plain versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import gc
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from zonefare.llm import (
    decontamination, language, line_spread, mixing, near_duplicates, passages, secrets, spots, token_files, toxicity,
)
from zonefare.llm.labelled import sample_labels
from zonefare.llm.tables import connected_components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def edited(text, changes, seed):
    rng, parts = random.Random(seed), text.split(" ")
    for place in rng.sample(range(len(parts)), changes):
        parts[place] = f"new{seed}"
    return " ".join(parts)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(1, 7)] + [(5, 5), (1, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{n: 100 for n in range(101, 141)}, **{n: 1 for n in range(2, 8)}}


@pytest.mark.parametrize("block", [2_000_000, 400])
def test_near_duplicates_match_all_pairs(spark, block):
    base = prose(5, 120)
    texts = odd_texts() + [edited(base, n % 8, n) for n in range(40)] + [prose(n, 60) for n in range(20, 25)] * 2
    sets = {}
    for n, text in enumerate(texts):
        w = words(text)
        sets[n * 3] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {n: n for n in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[group[a]] for a in group):
            break
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), near_duplicates.Matching(block_shingles=block, shared=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        n: (len(sets[n]), group[n], group[n] == n) for n in sets
    }


def test_pages_of_one_template_are_not_compared_with_each_other(spark):
    template = prose(900, 160)
    pages = [f"{template} {prose(901 + n, 160)}" for n in range(300)]
    copies = [edited(pages[n], 3, n) for n in range(0, 300, 30)]
    docs = documents(spark, pages + copies)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    expected = {3 * (300 + place): 3 * n for place, n in enumerate(range(0, 300, 30))}
    assert {row.doc_id: row.component_id for row in rows if not row.kept} == expected
    sketches = spark.createDataFrame([(3 * n, [1]) for n in range(310)], "doc_id long, keys array<long>")  # one neighbourhood of all
    near = near_duplicates.neighbourhoods(docs.select("doc_id", "text"), sketches)
    area = {row.doc_id: row.area for row in near.collect()}
    assert all(area[copy] == area[page] for copy, page in expected.items())
    assert max(Counter(area.values()).values()) <= 4  # a few pages go on with the same short word after the template


def test_copies_hand_on_their_shared_shingles_once():
    base = words(prose(1, 200))
    texts = [" ".join([*base, f"end{n}"]) for n in range(300)]
    batch = pa.RecordBatch.from_pydict({"area": [7] * 300, "doc_id": list(range(300)), "text": texts})
    every, none = np.full(1 << 24, 255, dtype=np.uint8), np.zeros(1 << 24, dtype=np.uint8)
    found = pa.Table.from_batches(near_duplicates._first_shingles([batch], every, none, near_duplicates.Matching()))
    assert set(found["doc_id"].to_pylist()) == set(range(300))
    assert found.num_rows < 1000  # each of the 300 has 50


@pytest.mark.parametrize("seed", range(20))
def test_thinned_out_entries_connect_the_same_rows(seed):
    rng = np.random.default_rng(seed)
    row, key = rng.integers(0, 15, 3 * seed), rng.integers(0, 40, 3 * seed).astype(np.uint64)

    def groups(entries):
        reached = {n: {n} for n in range(15)}
        for n in entries:
            for m in entries:
                if key[n] == key[m] and row[n] % 3 == row[m] % 3:
                    both = reached[row[n]] | reached[row[m]]
                    reached.update(dict.fromkeys(both, both))
        return reached

    assert groups(near_duplicates.connecting(row % 3, key, row).tolist()) == groups(range(len(row)))


def test_small_neighbourhoods_stay_whole_without_reading_texts(spark):
    unread = F.raise_error(F.lit("a text was read")).cast("string").alias("text")
    sketches = spark.createDataFrame([(n, [n // 4]) for n in range(8)], "doc_id long, keys array<long>")
    near = near_duplicates.neighbourhoods(spark.range(8).select(F.col("id").alias("doc_id"), unread), sketches)
    assert {row.doc_id: row.area for row in near.collect()} == {n: n // 4 * 4 for n in range(8)}


def test_small_and_split_neighbourhoods_give_the_same_groups(spark):
    texts = [edited(prose(seed, 120), n % 3, n) for seed, copies in ((5, 12), (6, 3), (7, 2)) for n in range(copies)]
    groups = lambda together: {
        row.doc_id: row.component_id
        for row in near_duplicates.near_duplicate_groups(documents(spark, texts), near_duplicates.Matching(together=together)).collect()
    }
    assert groups(5) == groups(100) == groups(0)
    assert set(groups(5).values()) == {0, 36, 45}


def test_repeated_passages_match_all_windows(spark):
    shared, other = prose(8, 70), prose(9, 49)
    texts = odd_texts() + [f"{prose(n, 30)} {shared if n % 2 else other} {prose(n + 50, 40)}" for n in range(100, 120)]
    owners = defaultdict(set)
    for n, text in enumerate(texts):
        w = words(text)
        for i in range(len(w) - 49):
            owners[tuple(w[i : i + 50])].add(n)
    expected = set()
    for n, text in enumerate(texts):
        w, last = words(text), None
        for i in range(len(w) - 49):
            if len(owners[tuple(w[i : i + 50])]) > 1:
                last = (last[0], i + 50) if last and last[1] >= i else (i, i + 50)
                expected = {x for x in expected if x[:2] != (n * 3, last[0])} | {(n * 3, *last)}
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["start_word"], r["end_word"]) for r in found} == expected


def test_passages_with_a_common_ending(spark):
    ending = prose(60, 35)
    texts = [f"{prose(n + 700, 30)} {prose(n // 2 + 800, 25)} {ending} {prose(n + 900, 30)}" for n in range(80)]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"] // 3, r["start_word"], r["end_word"]) for r in found} == {(n, 30, 90) for n in range(80)}


def test_reordered_benchmark_items_are_found(spark):
    item = prose(30, 40)
    w = item.split()
    turned = " ".join(w[20:] + ["between"] + w[:20]).upper()
    texts = odd_texts() + [f"{prose(31, 50)} {item}", f"{turned}! {prose(32, 50)}", " ".join(w[:12]) + " " + prose(33, 60)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(34, 30))], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents(spark, texts), items).collect()
    first = 3 * len(odd_texts())
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(first, 1, 1.0), (first + 3, 1, 1.0)}
    assert [len(r["tiles"]) for r in sorted(found)] == [1, 2]


def test_token_files_give_back_every_id(spark, scratch_dir):
    texts = odd_texts() + ["Don't stop 'til it's 12,5% of <|endoftext|> x", "a'b 'S \"'ll\" é́ -́x", None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, texts)
    manifest = token_files.write_token_files(docs, scratch_dir + "/tokens", path, 2)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_token_files(spark, manifest).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[n * 3] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())), text
        start += len(ids)


def test_workers_drop_the_encoder_after_the_files_are_written(spark, scratch_dir):
    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"encoders": [sum(type(x).__name__ == "WordEncoder" for x in gc.get_objects())]})

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents(spark, odd_texts()), scratch_dir + "/tokens", path, 2)
    found = spark.range(0, 80, 1, 8).mapInArrow(kept, "encoders long").collect()
    assert [r["encoders"] for r in found] == [0] * 8


def test_mix_meets_targets_and_repeats_itself(spark):
    small = [text for text in odd_texts() if len(words(text)) < 1000]  # a longer one exceeds its source's target
    docs = documents(spark, small + [prose(n, 5 + n % 60) for n in range(600)], sources=4)
    rows = mixing.taken_words(docs).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken = defaultdict(int)
    for r in rows:
        taken[sources[r["doc_id"]], r["target"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(total - target) <= 0.01 * target for (_, target), total in taken.items())
    assert sorted(rows) == sorted(mixing.taken_words(docs).collect())
    tree = mixing.split_quotas(np.array([40, 7, 0, 90]), 4, np.random.default_rng(1))
    assert tree.sum(axis=0).tolist() == [40, 7, 0, 90] and np.ptp(tree.sum(axis=1)) <= 1
    assert all(len(r["shards"]) * r["size"] == r["taken"] for r in rows)
    copies = mixing.mix_sources(docs, shards=4)
    assert copies.columns == [*docs.columns, "shard", "copy"]
    counts = {r["doc_id"]: r["count"] for r in copies.groupBy("doc_id").count().collect()}
    assert all(counts.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in rows)
    assert copies.select("doc_id", "copy").distinct().count() == copies.count()


def test_mix_repeats_short_texts_beside_one_too_long(spark):
    texts = [("a", prose(1, 900))] + [("a", prose(n, 10)) for n in range(10)] + [("b", prose(n, 10)) for n in range(50)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, source string, text string")
    taken = mixing.taken_words(docs).groupBy("target").agg(F.sum("taken")).collect()
    assert sorted(map(tuple, taken)) == [(500.0, 300), (1000.0, 1000)]


def test_one_block_may_go_over_the_target():
    size = np.array([900] + [10] * 10)
    assert [int(size @ mixing.block_copies(size, target, range(11))) for target in (500, 700, 800, 1200, 5000)] == [300, 1000, 1000, 1200, 3000]


def test_targets_share_out_what_a_source_cannot_give():
    assert mixing.target_sizes(np.array([10, 100, 100]), np.array([4.0, 1.0, 1.0])).tolist() == [30, 90, 90]
    assert mixing.target_sizes(np.array([0, 0]), np.array([1.0, 2.0])).tolist() == [0, 0]


def test_secrets_by_form_and_by_randomness(spark):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    texts = odd_texts() + [
        'é token = "abc" Secret: "q1w2e3r4"', "password=token:abcdefgh", "AKIA" + "A1" * 8 + " AKIA12", "deadbeef" * 3 + "é" + "0" * 23,
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=64)) for _ in range(20)),
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1111111111111111111111111111111111 " * 20,
    ]
    rows = {r["doc_id"] // 3: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    spans = lambda n, column="base": [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in rows[n][column]]
    first = len(odd_texts())
    assert all(spans(n) == [] for n in range(first))
    assert spans(first) == [("assign", 16, 33)]
    assert spans(first + 1) == []
    assert spans(first + 2) == [("access", 0, 20)]
    assert spans(first + 3) == [("hex", 0, 24)]
    assert len(spans(first + 4, "random")) >= 18
    assert spans(first + 5, "random") == []


def test_keys_in_groups_are_secrets_and_titles_in_groups_are_not(spark):
    # All keys here are made up for the test.
    rng = random.Random(8)
    keys = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)]
    titles = ["-".join(prose(n, 9).lower().split()) + "-2024" for n in range(400)]
    texts = [f"é {key} and" for key in keys] + [f"é {title} and" for title in titles] + ["-" * 30 + "a1"]
    rows = {r["doc_id"] // 3: r["random"] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    found = [n for n in range(200) if [(s["start"], s["end"]) for s in rows[n]] == [(2, 38)]]
    assert len(found) >= 190
    assert sum(len(rows[n]) for n in range(200, len(texts))) <= 8


def test_fingerprints_of_equal_edited_and_next_texts(spark):
    texts = odd_texts() + [f"the {prose(40, 60)} of the {prose(41, 60)} and a {prose(42, 30)}"] * 2
    rows = {r["doc_id"]: r for r in spots.with_next_text(documents(spark, texts), 5).collect()}
    ids = sorted(rows, reverse=True)
    assert all(rows[a]["next_text"] == rows[b]["text"] for a, b in zip(ids, ids[1:] + ids[:1], strict=True))
    named = documents(spark, texts).select("doc_id", spots.spot_signatures(F.coalesce("text", F.lit(""))).alias("s"))
    prints = {r["doc_id"]: r["f"] for r in named.select("doc_id", spots.fingerprint(F.col("s")).alias("f")).collect()}
    assert prints[ids[0]] == prints[ids[1]] and len(set(prints.values())) == len(texts) - 3
    pair = named.where(F.col("doc_id").isin(ids[:2])).agg(F.collect_list("s").alias("s"))
    assert pair.select(spots.likeness(F.col("s")[0], F.col("s")[1])).first()[0] == 1.0


def test_fingerprints_without_known_common_words(spark):
    listed, running = prose(43, 60), " and the ".join(prose(n, 4) for n in range(20))
    half = " ".join(listed.split()[:30])
    pairs = spark.createDataFrame([(listed, f"{half} {running}"), ("red car", "red car!")], "a string, b string")
    alike = [r[0] for r in pairs.select(spots.likeness(*(spots.spot_signatures(F.col(name)) for name in "ab"))).collect()]
    assert alike[0] > 0.2 and alike[1] > 0
    texts = [("ru", "и " + " и ".join(prose(n, 3) for n in range(30)))] * 2 + [(None, "το σπίτι το")]
    assert {"и", "το"} <= set(spots.common_words(spark.createDataFrame(texts, "lang string, text string")))


def test_boilerplate_needs_enough_sites(spark):
    common, rare = "All rights reserved", "Seen on four sites"
    texts = odd_texts() + [f"{prose(n, 10)}\n {common.upper()}\n" + (rare if n % 12 < 4 else "end") for n in range(48)]
    docs = documents(spark, texts).withColumn("site", F.concat(F.lit("h"), (F.col("doc_id") / 3 + 2) % 12))
    found = {r["doc_id"]: r for r in line_spread.remove_boilerplate(docs, sites=5, site="site").collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in (common.upper(), "end"))
        assert found[n * 3]["text"] == kept
    assert found[0]["n_lines"] == 0 and found[3]["n_removed"] == 0


def test_languages_of_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_languages(docs.where(~held))
    found = language.identify_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    odd = [r["lang_pred"] for r in language.identify_languages(documents(spark, odd_texts()), model).collect()]
    assert [n for n, lang in enumerate(odd) if lang == "und"] == [0, 1, 2, 9]


def test_languages_behind_a_shared_header(spark):
    other = str.maketrans("aeiourstlnm", "uoaeitlrnsm")
    header = prose(1, 100)
    texts = [(2 * n + (lang == "a"), lang, header + " " + (prose(n, 4000) if lang == "a" else prose(n, 4000).translate(other) + " bcd")) for n in range(50, 53) for lang in "ab"]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id int, lang string, text string"))
    assert (model.cost > np.log2(19_000)).all()  # three texts fill the sample
    one = language.fit_languages(spark.createDataFrame([(n, lang, header + (" été" if lang == "a" else " füß") * 400) for n, lang, _ in texts], "doc_id int, lang string, text string"))
    found = language.identify_languages(spark.createDataFrame([(1, "été été"), (2, "füß füß")], "doc_id long, text string"), one)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["a", "b"]


def test_a_language_made_of_copies_is_learnt(spark):
    texts = [(n, "a", "été à la plage") for n in range(3000)] + [(n, "b", prose(n, 50)) for n in range(3000, 3010)]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id long, lang string, text string"))
    assert sorted(model.languages) == ["a", "b"]


def test_toxicity_of_held_out_texts(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(held), "doc_id").toPandas()
    flagged = rows["score"] >= 0.7
    assert rows["toxic"][flagged].mean() > 0.9
    assert flagged[rows["toxic"] == 1].mean() > 0.8
    odd = toxicity.score_toxicity(documents(spark, odd_texts()), model).toPandas()
    assert odd["score"].between(0, 1).all()
    assert (odd["score"][[0, 1, 2, 9]] < 0.5).all()  # those without letters
    clean = docs.join(labels.where(held & F.expr("toxic = 0")), "doc_id").select("doc_id", "text").limit(300)
    flagged = lambda times: toxicity.score_toxicity(clean.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), times)), model).where("score >= 0.7").count()
    assert flagged(100) == flagged(1)


def test_toxicity_ratios_follow_the_smoothed_counts(spark):
    # The word "grob" stands for an insult, made up for the test.
    texts = [(n, f"{prose(n % 7, 20)} {prose(n, 2)} {'grob' if n % 5 == 0 else ''}", int(n % 5 == 0)) for n in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.drop("toxic"), labels)
    apart = {r["doc_id"] for r in sample_labels(labels, "toxic", 20_000).where("apart").collect()}
    count = {0: defaultdict(int), 1: defaultdict(int), 2: defaultdict(int)}
    for n, text, toxic in texts:
        for word in set(re.findall("[a-z]+", text)):
            count[2][word] += 1
            count[toxic][word] += n not in apart
    p = []
    for toxic in (1, 0):
        total, freed = sum(count[toxic].values()), sum(min(c, toxicity.DISCOUNT) for c in count[toxic].values())
        p.append({w: (max(count[toxic][w] - toxicity.DISCOUNT, 0) + freed * c / sum(count[2].values())) / total for w, c in count[2].items()})
    expected = sorted(np.log(p[0][w] / p[1][w]) - toxicity.MARGIN for w in count[2] if np.log(p[0][w] / p[1][w]) > toxicity.MARGIN)
    assert len(expected) and np.allclose(sorted(model.evidence), expected)


def test_empty_tables(spark):
    none = documents(spark, odd_texts()).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        near_duplicates.near_duplicate_groups(none), passages.repeated_passages(none), decontamination.benchmark_leaks(none, items),
        mixing.taken_words(none), mixing.mix_sources(none), secrets.find_secrets(none), spots.with_next_text(none, 4), line_spread.remove_boilerplate(none),
    ):
        assert found.count() == 0
    assert decontamination.benchmark_leaks(documents(spark, odd_texts()), items).count() == 0


def test_empty_token_files(spark, scratch_dir):
    none = documents(spark, odd_texts()).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.read_token_files(spark, token_files.write_token_files(none, scratch_dir + "/t", path, 2)).count() == 0

