"""Corpus operators against plain Python versions, on texts made up for the tests."""

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lumigrid.llm import (
    arc_to_warc,
    decontamination,
    line_dedup,
    quality_classifier,
    quality_rules,
    sequence_shards,
    shingle_join,
    source_mixing,
    span_dedup,
    token_counts,
)
from lumigrid.llm.components import components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _texts():
    """Random sentences with exact and near copies, shared passages, repeats, odd white space, null and empty texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(600)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 40, 120, 400]))) for _ in range(60)]
    for k in range(12):
        words = texts[40 + k % 3].split()
        words[rng.randrange(len(words))] = f"changed{k}"
        texts.append(" ".join(words))
        texts.append(f"{texts[k]}\n{passage}\n{texts[k + 1]}")
    long_line = "This Line Is Long Enough To Be Compared Between Texts"
    texts += [f"{t}\n  {long_line} \n{long_line.lower()}" for t in texts[:7]]
    texts += [None, "", " \t\n ", "one", "One", "same " * 90, "A b c  d \r\n\x00 <s> \U0001f600", texts[5], texts[5].upper()]
    return texts


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"s{k % 3}" if k % 7 else None, 1.0, "x") for k, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, key string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")



def test_lines_shared_by_many_documents_stay_once(docs, nothing):
    keys = {k: [(line, line.strip(" \t\n\x0b\x0c\r").translate(LOWER)) for line in (t or "").split("\n")] for k, t in TEXTS.items()}
    holders = {}
    for k, lines in keys.items():
        for _, key in lines:
            holders.setdefault(key, set()).add(k)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(found) == len(TEXTS) and sum(r.n_dropped for r in found.values()) > 0
    for k, lines in keys.items():
        kept = [line for line, key in lines if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == k]
        assert (found[k].text, found[k].n_lines, found[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_batches_of_lines_meet_the_runs_before_them(docs, monkeypatch):
    """Every batch is compared with the runs so far, and these are merged into a second level."""
    asked, levels = [], []
    unseen, merged = line_dedup.LineRuns.unseen, line_dedup.LineRuns.merged
    monkeypatch.setattr(line_dedup.LineRuns, "unseen", lambda runs, lines: asked.append(runs.written) or unseen(runs, lines))
    monkeypatch.setattr(line_dedup.LineRuns, "merged", lambda runs: levels.append(len(runs.levels)) or merged(runs))
    line_dedup.drop_repeated_lines(docs)
    assert len(asked) == line_dedup.BATCHES and asked == sorted(set(asked)) and levels[-1] > 1


def test_line_runs_compact_and_know_their_lines(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"), fan_in=2)
    for batch in range(6):
        runs.add(spark.createDataFrame([(1, batch), (10 + batch, batch)], "key long, doc_id long"))
    assert len(runs.levels) > 1 and all(len(level) <= 2 for level in runs.levels)
    assert {(r.key, r.n_docs, r.last_doc) for r in runs.merged().collect()} == {(1, 6, 5), *((10 + k, 1, k) for k in range(6))}
    fresh = runs.unseen(spark.createDataFrame([(1, 9), (99, 9)], "key long, doc_id long"))
    assert [r.key for r in fresh.collect()] == [99]


def test_repeated_passages_stay_at_their_first_place(docs, nothing):
    seen, found = set(), {r.doc_id: r for r in span_dedup.drop_repeated_spans(docs).collect()}
    for k, text in TEXTS.items():
        words = _split(text)
        drop = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            drop.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in drop)
        assert (found[k].text, found[k].n_words, found[k].n_removed) == (kept, len(words), len(drop))
    assert span_dedup.drop_repeated_spans(nothing).count() == 0


def test_a_passage_in_every_document_does_not_fill_one_group(spark):
    passage = " ".join(f"licence{k}" for k in range(60))
    rows = [(k, " ".join([*(f"a{k}x{j}" for j in range(30)), passage, *(f"b{k}x{j}" for j in range(30))])) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert span_dedup._paths(docs, 20, 6).groupBy("gram").count().agg(F.max("count")).first()[0] <= 4
    windows = span_dedup._windows_of(docs, docs.selectExpr("doc_id", "0 as start", "101 as n"), 20)
    assert windows.groupBy("hash").count().agg(F.max("count")).first()[0] <= 4
    assert {r.doc_id: r.n_removed for r in span_dedup.drop_repeated_spans(docs).collect()} == {k: 60 * (k > 0) for k in range(400)}


def test_near_duplicate_groups_equal_all_pairs(docs, nothing):
    sets = {}
    for k, text in TEXTS.items():
        words = _split((text or "").translate(LOWER))
        sets[k] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in TEXTS}
    for a in TEXTS:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in TEXTS}
    assert shingle_join.near_duplicates(nothing).count() == 0


def test_components_of_chains_and_cycles(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(40, 42), (42, 41), (41, 40), (50, 50), (2, 1)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, 40: 40, 41: 40, 42: 40}


@pytest.mark.parametrize("chunk_chars", [1 << 20, 13])
def test_token_counts_equal_the_library(docs, nothing, chunk_chars):
    model = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model, chunk_chars).collect()}
    assert found == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in TEXTS.items()}
    assert token_counts.count_tokens(nothing, model).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    found = source_mixing.mix_sources(docs).toPandas()
    assert len(found) == len(TEXTS) and found.copies.between(0, 2).all()
    assert dict(zip(found.doc_id, found["size"], strict=True)) == {k: len(_split(t)) for k, t in TEXTS.items()}
    found["taken"] = found["size"] * found.copies
    sources = found.groupby("target").agg(size=("source_size", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.index) <= 0.02 * sources["size"]).all() and (sources.index <= 2 * sources["size"]).all()
    again = source_mixing.mix_sources(docs.repartition(5)).toPandas()
    assert found.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert source_mixing.mix_sources(nothing).count() == 0


def test_source_targets_reshare_what_is_above(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 100)], "source string, size long")
    found = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 share 2415 words: a and c stop at 20 and 200, null at 1000, and b takes the rest.
    assert found == pytest.approx({"a": 20, "c": 200, None: 1000, "b": 1195})


def test_rule_measures(docs, nothing):
    ratios, bits = quality_rules.ngram_ratios(docs.withColumn("trusted", F.lit(True)))
    assert abs(quality_rules.LEVELS[quality_rules.level_array(ratios, bits)]).max() < 0.1  # the same text on both sides
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs, ratios, bits).collect()}
    for k, text in TEXTS.items():
        words, lines = _split(text), [line for line in (text or "").split("\n") if _split(line)]
        places = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        repeated = {at + j for found_at in places.values() if len(found_at) > 1 for at in found_at for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.apply_rules(nothing, ratios, bits).count() == 0


def test_rule_evidence_means_the_same_at_every_size(spark, monkeypatch):
    def corpus(size):
        """Made-up texts: half of them trusted, a fifth junk with words of its own."""
        rng = random.Random(3)
        rows = []
        for k in range(size):
            junk = k % 5 == 0
            words = [f"{'junk' if junk else 'word'}{rng.randrange(40 if junk else 1000)}" for _ in range(200)]
            rows.append((k, " ".join(words), not junk and k % 2 == 0))
        return spark.createDataFrame(rows, "doc_id long, text string, trusted boolean").repartition(3)

    lowest = []
    for size in (300, 3000):
        docs = corpus(size)
        ratios, bits = quality_rules.ngram_ratios(docs)
        different = {g for r in docs.collect() for w in [r.text.split()] for g in (*w, *zip(w, w[1:], strict=False))}
        assert 2**bits > 0.8 * len(different)
        sent = {r.doc_id: r for r in quality_rules.apply_rules(docs, ratios, bits).collect()}
        assert all(r.kept == (k % 5 > 0) for k, r in sent.items())
        lowest.append(min(r.log_ratio for r in sent.values()))
        monkeypatch.setattr(quality_rules, "COMMON_SHARE", 1e-4)
        ratios = quality_rules.ngram_ratios(docs)[0]
        assert len(quality_rules._common_ratios(ratios)[0]) < len(different) / 2
        joined = quality_rules.apply_rules(docs, ratios, bits, sent_bits=0).collect()
        assert len(joined) == size and all(abs(r.log_ratio - sent[r.doc_id].log_ratio) < 1e-5 for r in joined)
    assert bits > quality_rules.MIN_BITS and lowest[1] > -0.7 and lowest[0] - lowest[1] < 0.3


@pytest.mark.parametrize("max_item_bytes", [1 << 20, 60])
def test_benchmark_passages_are_found_with_their_place(spark, nothing, max_item_bytes):
    question = "Which of these twelve words, in order, tell a test from ordinary text?"
    rows = [(1, f"Intro. {question.upper()} -- end"), (2, "nothing here"), (3, None), (4, "so: Yes/No!"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("q", question), ("q", question), ("short", "yes no"), ("none", "?!"), ("null", None)], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items, max_item_bytes=max_item_bytes).collect()}
    assert {k: (len(r.hit_words), r["items"]) for k, r in found.items()} == {1: (13, ["q"]), 2: (0, []), 3: (0, []), 4: (2, ["short"]), 5: (0, [])}
    (span,) = found[1].spans
    assert rows[0][1][span.start : span.end] == question.upper()[:-1]
    assert decontamination.find_passages(nothing, items).count() == 0


def test_classifier_tells_held_out_texts_apart(spark, nothing):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(["calm", "clear", "plain", "and"] if k % 2 else ["buy", "now", "!!", "and"], k=30)), k % 2) for k in range(300)]
    docs = spark.createDataFrame([*rows, (998, None, 1), (999, "", 1)], "doc_id long, text string, label int")
    weights = quality_classifier.train(docs, docs.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, weights).collect()}
    assert all((scores[k] >= 0.5) == bool(label) for k, _, label in rows[200:])
    assert scores[998] == scores[999] and 0 <= scores[999] <= 1
    assert set(quality_classifier.keep_good(docs, weights).columns) == set(docs.columns)
    untrained = quality_classifier.train(nothing, nothing.select("doc_id", F.lit(1).alias("label")))
    assert not untrained.any()


def test_slots_are_a_permutation():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(sequence_shards.slots(np.arange(size), size)) == list(range(size))
    assert (sequence_shards.slots(np.arange(100), 100, 1) != sequence_shards.slots(np.arange(100), 100, 2)).any()


def test_shards_hold_every_document(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    ranks, folder = os.path.join(os.environ["TOKENIZER_DIR"], sequence_shards.RANKS), str(tmp_path / "shards")
    index = sequence_shards.write_shards(spark.read.parquet(str(tmp_path / "docs")), folder, ranks, 64, 30).toPandas()
    places = index[["slot", "shard", "row"]].drop_duplicates().sort_values("slot").reset_index(drop=True)
    assert places.slot.is_unique and (places.shard == places.slot // 30).all() and places.shard.nunique() > 1
    assert (places.row == places.groupby("shard").cumcount()).all()
    sequences = dict(zip(places.slot, sequence_shards.read_sequences(folder, sequence_tokens=64), strict=True))
    middle = places.iloc[len(places) // 2]
    assert (next(sequence_shards.read_sequences(folder, middle.shard, middle.row, 64)) == sequences[middle.slot]).all()
    with open(ranks, "rb") as file:
        encoding = sequence_shards.Encoder(file.read()).encoding
    for k, pieces in index.sort_values("part").groupby("doc_id"):
        tokens = np.concatenate([sequences[p.slot][p.at : p.at + p.n_tokens] for p in pieces.itertuples()])
        assert tokens.tolist() == [*encoding.encode_ordinary(TEXTS[k] or ""), 50256]
    assert index.doc_id.nunique() == len(TEXTS)


def test_arc_records_become_warc_records(spark, tmp_path):
    """Two ARC files made up for the test, one of each version, that share a payload."""
    page, small = b"<p>\r\n\r\nWARC/1.0\r\n\r\n" + b"x" * 100, b"tiny"

    def archive(name, version, payloads):
        out = b""
        about = f"{version} 0 test\nfields\n".encode()
        extra = " 200 - - 0 a.arc" if version == 2 else ""
        out += f"filedesc://{name} 0.0.0.0 20010203040506 text/plain{extra} {len(about)}\n".encode() + about
        for k, payload in payloads:
            body = f"HTTP/1.1 200 OK\r\nX-Id: {k}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
            out += f"\nhttp://a/{k} 192.0.2.1 20010203040506 text/html{extra} {len(body)}\n".encode() + body
        return name, bytearray(out)

    archives = spark.createDataFrame([archive("a", 1, [(2, page), (3, small), (4, b"")]), archive("b", 2, [(1, page), (5, small)])], "name string, content binary")
    records = arc_to_warc.read_arc(archives).withColumn("id", arc_to_warc.header("http", "X-Id").cast("int"))
    arc_to_warc.write_warc(arc_to_warc.mark_revisits(records, "id"), str(tmp_path / "warc"))
    found = {r.url[-1]: r for r in arc_to_warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {k: r.record_type for k, r in found.items()} == {"1": "response", "2": "revisit", "3": "response", "4": "response", "5": "response"}
    assert found["2"].refers_to == found["1"].record_id and found["2"].payload_bytes == len(page)
    assert found["1"].digest == found["2"].digest == hashlib.sha256(page).hexdigest() and found["1"].date == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="no ARC record"):
        list(arc_to_warc.arc_records("bad", b"http://a 1 2 text/html 99\nshort"))
