"""Text operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from lategame.llm import language_id, packing, passage_dedup, piece_sampling, secret_scan, simhash_dedup, suffix_dedup
from lategame.llm import token_count

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")


def _texts():
    """Made-up texts: copies, shared passages, one letter repeated, no words, long and odd ones."""
    rng = random.Random(5)
    words = ["sun", "Moon", "river", "stone", "élan", "日本", "x1", "of", "the"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(30)]
    shared = " ".join(rng.choices(words, k=60))
    return [
        None, "", " \n\t ", "!!! 123", "a" * 900, "line of text\n" * 60, *prose, prose[3], prose[3], prose[4] + " end",
        "start " + shared, shared + " stop", "mid " + shared + " mid " + shared, "w " * 4000, "\U0001f600 ▁ a  b c",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column named like the operators' own, a repeated row and a row without id."""
    rows = [(k, t, k) for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", 0)], "doc_id long, text string, size long")


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_rule_spans_match_plain_patterns(spark):
    # Made-up credentials.
    texts = [
        "\U0001f600 PassWord = 'abc12345' secret:token: abcdefgh", "api_key=short1 AKIA" + "A1B2" * 5, "f" * 23, "0a" * 14 + "g", None, "",
    ]
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(df).collect():
        want = [
            (m.start(), k, m.end())
            for k, (pattern, group, least) in patterns.items()
            for m in re.finditer(pattern, texts[row["doc_id"]] or "", re.ASCII)
            if len(m[group]) >= least
        ]
        assert sorted(want) == sorted((s["start"], s["kind"], s["end"]) for s in row["rule_spans"])


def test_random_looking_strings_are_found_and_redacted_but_harmless_ones_stay(spark):
    # Made-up strings: a random key, a UUID and words run together.
    key, uuid, word = "Zx8Qm2Lp9Rt4Vw7Ya1Bc3Df6Gh5Jk0", "123e4567-e89b-42d3-a456-426614174000", "thequickbrownfoxjumpsoverthelazydog"
    df = spark.createDataFrame([(1, f"a {key} b {uuid} {word}", 5)], "doc_id long, text string, spans int")
    assert [s["kind"] for s in secret_scan.find_secrets(df).first()["spans"]] == ["entropy_base64"]
    assert tuple(secret_scan.redact_secrets(df).first()) == (1, f"a [SECRET] b {uuid} {word}", 5)


def test_chunked_counts_equal_whole_counts():
    counter, model = token_count.ChunkedCounter(PIECES, 300, 20), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(1)
    noise = "".join(rng.choice("ab ▁é\U0001f600\n") for _ in range(4000))
    texts = [t for t in _texts() if t] + ["日本" * 700, " " * 2000, noise]
    assert counter.count_all(texts) == [len(model.encode(t)) for t in texts]


def test_token_counts_of_a_table(docs, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = Counter(map(tuple, token_count.count_tokens(docs, PIECES).collect()))
    assert got == Counter((i, len(t.encode()), len(model.encode(t))) for i, t in rows)


def test_passages_of_earlier_documents_are_removed(docs, rows):
    first = {}
    words = [(i, re.findall("[^\x20\x09-\x0d]+", t)) for i, t in rows]
    for i, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = Counter()
    for i, w in words:
        gone = {p for k in range(len(w) - 12) if i is not None and first[tuple(w[k : k + 13])] < i for p in range(k, k + 13)}
        want[i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    assert Counter(map(tuple, passage_dedup.remove_repeated_passages(docs).collect())) == want


def test_sketch_slices_survive_packing():
    rng = np.random.default_rng(5)
    for share in (0, 0.001, 0.3, 1):
        plane = np.packbits(rng.random(8 * 4096) < share)
        assert (passage_dedup._unpacked(passage_dedup._packed(plane), 4096) == plane).all()


def test_repeated_strings_are_removed_everywhere(docs, rows):
    data = [(i, t.encode()) for i, t in rows]
    seen = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())
        want[i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)] += 1
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want
    cut = suffix_dedup.cut_repeated_strings(docs, spare_first=False)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_one_place_of_each_repeated_string_stays(docs, rows):
    """Texts in order of their hash; a byte goes if a string of 200 over it has started before."""
    ordered = docs.selectExpr("coalesce(text, '') AS text", "xxhash64(coalesce(text, '')) AS mark").distinct().orderBy("mark")
    first, want = {}, {}
    for text, _ in ordered.collect():
        b = text.encode()
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 199):
            if first.setdefault(b[k : k + 200], (text, k)) != (text, k):
                gone[k : k + 200] = True
        want[text] = bytes(x for x, g in zip(b, gone) if not g).decode("utf-8", "ignore")
    for parts in (1, 6):
        cut = suffix_dedup.cut_repeated_strings(docs.repartition(parts)).collect()
        assert Counter((r["doc_id"], r["text"] or "") for r in cut) == Counter((i, want[t]) for i, t in rows)


def _simhash(text: str) -> int:
    import xxhash

    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_the_components_of_close_fingerprints(docs, rows):
    marks = {(i, _simhash(t)) for i, t in rows}
    group = {m: {m} for _, m in marks}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    want = {(i, m, min((j for j, n in marks if n in group[m] and j is not None), default=None)) for i, m in marks}
    got = simhash_dedup.group_by_simhash(docs).collect()
    assert {(r[0], r[1] % 2**64, r[2]) for r in got} == want and len(got) == len(rows)
    kept = simhash_dedup.keep_one_per_group(docs).collect()
    firsts = {i for i, _, first in want if i == first}
    assert Counter(r["doc_id"] for r in kept) == Counter([*(i for i in firsts if i is not None), None])


def test_different_documents_under_one_id_all_stay(spark):
    texts = ["the sun rises over the old stone bridge", "a recipe for bread needs flour water and salt"]
    df = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0])], "doc_id long, text string")
    assert sorted(r["text"] for r in simhash_dedup.keep_one_per_group(df).collect()) == sorted(texts)


def test_remembered_words_give_the_vocabulary_library_s_ids():
    encoder, library = packing.WordEncoder(BYTES), tokenizers.Tokenizer.from_file(BYTES)
    rng = random.Random(2)
    parts = ["a", "B", " ", " ", "\n", "\xa0", "\x1c", "é", "'s", "12", "!", "<|endoftext|>", "\t", "日"]
    texts = [t or "" for t in _texts()] + ["".join(rng.choices(parts, k=40)) for _ in range(2000)]
    for t in texts:
        assert packing.id_list(encoder.encode(t)).tolist() == library.encode(t, add_special_tokens=False).ids


def test_packed_pieces_fill_sequences_without_gaps_and_restore_the_ids(docs, rows):
    packed = packing.pack(packing.cut_pieces(docs, BYTES)).toPandas()
    places = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() and g["length"].sum() <= 1024 for _, g in places)
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 1024 + 2
    library, want = tokenizers.Tokenizer.from_file(BYTES), Counter()
    for i, t in rows:
        ids, at = [*library.encode(t, add_special_tokens=False).ids, 2], 0
        for k, size in enumerate([len(ids) % 1024 or 1024, *[1024] * ((len(ids) - 1) // 1024)]):
            want[i, k, at, tuple(ids[at : at + size])] += 1
            at += size
    pieces = packed.astype({"doc_id": object})
    got = Counter(
        (None if i != i else i, k, start, tuple(map(int, ids)))
        for i, k, start, ids in pieces[["doc_id", "piece", "start", "payload"]].itertuples(index=False)
    )
    assert got == want


def test_plan_uses_exact_complements():
    # 600 + 424, 500 + 300 + 224 and 1024 alone leave nothing over.
    places = packing.plan_sequences({600: 10, 424: 10, 500: 7, 300: 7, 224: 7, 1024: 3})
    assert max(sequence + last - first for _, first, last, sequence, _ in places) + 1 == 20


def test_sampled_pieces_are_lossless_reproducible_and_drawn_by_probability(docs, rows):
    report = piece_sampling.sampled_pieces_report(docs).collect()
    again = piece_sampling.sampled_pieces_report(docs.repartition(5)).collect()
    assert all(r["lossless"] for r in report)
    assert Counter((r[0], tuple(r[2])) for r in report) == Counter((r[0], tuple(r[2])) for r in again)
    lattice, n = piece_sampling.PieceLattice(PIECES), 20_000
    drawn = Counter(tuple(x) for x in lattice.sample(["sun"] * n, np.arange(n, dtype=np.uint64)))
    score = {lattice.pieces[lattice.piece_at[k]]: lattice.score_at[k] for k in range(len(lattice.piece_at)) if lattice.piece_at[k] >= 0}
    weight = lambda ids: np.exp(sum(score[lattice.pieces[i]] for i in ids))
    total = sum(weight(ids) for ids in drawn)
    assert all(abs(count / n - weight(ids) / total) < 0.02 for ids, count in drawn.items())


def test_language_is_learned_from_labels_alone(spark):
    rng, words = random.Random(3), {"aa": ["bado", "kimu", "zaro"], "bb": ["thren", "schul", "pfenk"]}
    made = [(k, " ".join(rng.choices(words[name], k=40)), name) for k in range(400) for name in [("aa", "bb")[k % 2]]]
    odd = [(1000, None, "aa"), (1001, "123 !", "bb"), (1002, "bado zaro kimu", None)]
    df = spark.createDataFrame([*made, *odd], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.language_report(df).collect()}
    unseen = [k for k, _, _ in made if got[k]["held_out"]]
    assert len(unseen) > 50 and sum(got[k]["lang_pred"] == made[k][2] for k in unseen) >= 0.98 * len(unseen)
    assert [got[k]["lang_pred"] for k in (1000, 1001, 1002)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_rare_languages_are_learned_too(spark):
    """Made-up languages of six words each, more than two hundred of them."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(220 * 6)]
    made = [(k, " ".join(rng.choices(words[k % 220 * 6 :][:6], k=30)), f"x{k % 220}") for k in range(220 * 10)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.language_report(df).collect()}
    assert sum(got[k] == name for k, _, name in made) >= 0.98 * len(made)


def test_letter_junk_goes_and_short_clean_texts_stay(spark):
    """Made-up languages and random letters."""
    rng, words = random.Random(3), {"aa": ["bado", "kimu", "zaro"], "bb": ["thren", "schul", "pfenk"]}
    made = [(k, " ".join(rng.choices(words[name], k=rng.randint(4, 40))), name) for k in range(2400) for name in [("aa", "bb")[k % 2]]]
    short = [(3000 + k, " ".join(rng.choices(words["aa"], k=4)), None) for k in range(50)]
    junk = [(4000 + k, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)), None) for k in range(50)]
    df = spark.createDataFrame([*made, *short, *junk], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.recognised_language(spark, df, "").collect()}
    assert len(kept & set(range(2400))) >= 0.99 * 2400
    assert len(kept & set(range(3000, 3050))) >= 49 and len(kept & set(range(4000, 4050))) <= 1


def _corpus(spark, rows):
    """A stored document table with extra columns named like those that the stages use."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    extra = {c: F.lit(None).cast("string") for c in ("id", "row", "mark", "size", "root", "n", "ranges", "found")}
    df.withColumns(extra).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_pipeline_keeps_clean_text_and_packs_it(spark):
    """Made-up prose in two languages with junk, copies, a shared passage and an invented password."""
    rng, words = random.Random(6), {"aa": ["bado", "kimu", "zaro", "lomi", "pelu"], "bb": ["thren", "schul", "pfenk", "grost", "knelf"]}
    prose = lambda name, k: " ".join(rng.choice(words[name]) + rng.choice("aeiou") for _ in range(k))
    shared = prose("aa", 70)
    texts = {k: (prose(name, 60), name) for k in range(1200) for name in [("aa", "bb")[k % 2]]}
    texts |= {2001: (texts[1][0], "bb"), 2002: (None, None), 2003: ("", "aa"), 2004: ("12 34 !", None), 2005: ("qxj zvw " * 30, None)}
    texts |= {3001: (prose("aa", 40) + " " + shared, "aa"), 3002: (shared + " " + prose("aa", 40), "aa")}
    texts[3003] = (prose("aa", 50) + " password = hunter2hunter2", "aa")
    folder = _corpus(spark, [(i, t, lang, "made up", 0) for i, (t, lang) in texts.items()])
    packed = corpus_pipeline.run(spark, folder).toPandas().sort_values(["doc_id", "piece"])
    library = tokenizers.Tokenizer.from_file(BYTES)
    found = {i: library.decode(np.concatenate(g["ids"].to_list())[:-1].tolist()) for i, g in packed.groupby("doc_id")}
    clean = [i for i in range(1200) if i != 1]
    assert sum(found.get(i) == texts[i][0] for i in clean) >= 0.99 * len(clean)
    assert (1 in found) and 2001 not in found and not {2002, 2003, 2004} & found.keys()
    assert "hunter2" not in found[3003] and found[3003].startswith(texts[3003][0][:200])
    assert sum(shared in found[i] for i in (3001, 3002)) == 1
    assert texts[3001][0][:200] in found[3001] and texts[3002][0][-200:] in found[3002]


def test_pipeline_of_an_empty_table(spark):
    assert corpus_pipeline.run(spark, _corpus(spark, [])).count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.where("FALSE")
    for result in (
        secret_scan.find_secrets(none), token_count.count_tokens(none, PIECES), passage_dedup.remove_repeated_passages(none),
        suffix_dedup.remove_repeated_strings(none), simhash_dedup.group_by_simhash(none), packing.packing_report(none),
        piece_sampling.sampled_pieces_report(none),
    ):
        assert result.count() == 0
    assert language_id.fit(none.selectExpr("doc_id", "text", "'x' AS lang")) is None
