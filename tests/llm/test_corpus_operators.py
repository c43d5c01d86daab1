"""Corpus operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from spanwright.llm import (chat, fingerprints, language, phrase_index, piece_encoding, repeats,
                            secret_scan, set_join, token_files, toxicity)

SCHEMA = "doc_id long, text string, key string, ids int, score int, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, repeated, long and foreign texts; near copies and shared passages."""
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(900)]

    def make(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, shared = make(200), make(40)
    near = base.split()
    near[100] = "changed"
    out = [None, "", " \n\t ", "one", "Two words", base, base, " ".join(near), make(300) + " " + shared,
           shared + "\n" + make(100), "x" * 5000, make(5000), "ünï ©ode  中文 🙂\r\n</s> <0x41>", "a a a " * 30]
    return {i * 7: t for i, t in enumerate(out)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns carry the names that the operators use for their own."""
    return spark.createDataFrame([(i, t, "k", 1, 2, "n") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_fingerprints_ignore_order_and_follow_insertions(spark):
    rows = [(0, "a b c\nd e\nf"), (1, "f\na b c\nd e"), (2, "a b c\nd e"), (3, "f"), (4, None), (5, "")]
    got = {r.doc_id: r for r in fingerprints.fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert got[0].words == got[1].words != got[2].words
    assert got[4].words == got[5].words
    one = spark.createDataFrame([(got[2].words, got[3].words, got[0].words)], "a array<long>, b array<long>, c array<long>")
    added, left = one.select(fingerprints.insert_words("a", "b"), fingerprints.delete_words("c", "b")).first()
    assert added == got[0].words and left == got[2].words


def test_lines_that_collide_in_one_hash_differ_in_the_others(spark):
    # Made up so that both lines have the same hash with the default seed.
    rows = spark.createDataFrame([(0, "one line and mor"), (1, "koubcvpcRUKirAm@")], "doc_id long, text string")
    assert rows.selectExpr("xxhash64(text)").distinct().count() == 1
    a, b = (r.words for r in fingerprints.fingerprints(rows, ["doc_id"]).collect())
    assert all(x != y for x, y in zip(a, b))


def test_likeness_follows_shared_text(spark, texts):
    long = texts[35]
    rows = [(0, long, long[:700] + texts[56][:300], 1), (1, texts[56], texts[56], 0)]
    got = {r.doc_id: r for r in fingerprints.revision_report(spark.createDataFrame(
        rows, "doc_id long, text string, edited_text string, next_id long")).collect()}
    assert got[1].near_edited == 1.0
    assert 0.3 < got[0].near_edited < 0.95 and got[0].near_next < 0.4


def test_likeness_survives_a_word_inserted_early(spark, texts):
    long = texts[77]
    rows = [(0, long, "inserted " + long, 1), (1, texts[56], texts[56], 0)]
    got = {r.doc_id: r for r in fingerprints.revision_report(spark.createDataFrame(
        rows, "doc_id long, text string, edited_text string, next_id long")).collect()}
    assert got[0].near_edited > 0.95 and got[0].near_next < 0.4


def test_pieces_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        own = piece_encoding.PieceEncoder(f.read())
    rng = random.Random(5)
    parts = [*" \n\tab▁1中🙂é", "the", "ing", "  ", "aaaa", "</s>", "----", "<0x0A>"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    for text in [t or "" for t in texts.values()] + made:
        ids = memoryview(own.encode(text)).cast("i").tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)


def test_pieces_replace_a_clashing_column(documents, texts, empty):
    path = tokenizer("piece_bpe_32k.model")
    back = piece_encoding.decode(piece_encoding.encode(documents, path), path)
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: t or "" for i, t in texts.items()}
    assert piece_encoding.encode(empty, path).count() == 0


def test_phrase_index_equals_brute_force(spark, documents, texts, empty):
    passage = " ".join(texts[56].split()[-30:])
    items = [(1, passage), (2, "Two, WORDS"), (3, None), (None, "one"), (10, "absent words"), (1, passage), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = {r.key: r for r in phrase_index.search(phrase_index.build_index(documents), benchmark).collect()}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            size = min(13, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == phrase[a:a + size]:
                        hit |= set(range(b, b + size))
                        found |= {str(item)} - {"None"}
        assert got[doc].n_words == len(own)
        assert {w for h in got[doc]["hits"] for w in range(h["from"], h["to"])} == hit
        assert got[doc]["items"] == sorted(found)
    assert phrase_index.search(phrase_index.build_index(empty), benchmark).count() == 0


def test_near_phrases_are_found(spark):
    rows = spark.createDataFrame([(0, "x alpha y gamma z beta"), (1, "alpha " + "q " * 90 + "beta gamma")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, "alpha beta gamma")], "item_id long, text string")
    got = {r.key: r for r in phrase_index.search(phrase_index.build_index(rows), items).collect()}
    assert (got[0]["items"], got[0].near_items, got[1].near_items) == ([], ["5"], [])


@pytest.mark.parametrize("partitions", [1, 3])
def test_near_phrases_are_found_in_every_document(spark, partitions):
    far = " q" * 30 + " "
    texts = ["alpha" + " q" * 90 + " beta gamma", "x alpha y gamma z beta", "alpha beta gamma", "gamma beta alpha",
             f"beta{far}alpha{far}gamma", f"alpha{far}beta{far}gamma", f"alpha{far}gamma{far}beta",
             "alpha beta", "gamma", "beta beta gamma gamma alpha alpha alpha", "alpha beta gamma x gamma beta alpha"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(5, "alpha beta gamma")], "item_id long, text string")
    index = phrase_index.build_index(rows.repartitionByRange(partitions, "doc_id"))
    got = {r.key: r for r in phrase_index.search(index, items).collect()}
    assert [d for d in got if got[d]["items"]] == [2, 10]
    assert sorted(d for d in got if got[d].near_items) == [1, 3, 4, 5, 6, 9]


def test_passes_do_not_change_matches(spark, monkeypatch):
    texts = ["one two three four", "three four", "x one y two", None, "five six one two three", "none"]
    rows = spark.createDataFrame(list(zip([None, None, 4, 4, 4, 5], texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["one two", "two three", "three four", "five", "four three", "six one"])],
        "item_id long, text string")
    index = phrase_index.build_index(rows)

    def found():
        return sorted(map(repr, phrase_index.search(index, items).collect()))

    whole = found()
    monkeypatch.setattr(phrase_index, "PASS_CHARS", 10)
    assert found() == whole and len(whole) == len(texts)


def test_benchmark_text_is_dropped_row_by_row(spark, tmp_path):
    passage = "these few words are the benchmark"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, passage), (None, "clean"), (3, passage), (3, "clean too"), (3, None), (None, None), (4, passage)]
    kept = corpus_pipeline.drop_benchmark_text(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [r for r in rows if r[1] != passage]))


def test_repeats_equal_brute_force(documents, texts, empty):
    seen, want = set(), {}
    for doc, text in texts.items():
        words = (text or "").encode().split()
        runs = {a: tuple(words[a:a + 13]) for a in range(len(words) - 12)}
        gone = {w for a, run in runs.items() if run in seen for w in range(a, a + 13)}
        seen |= set(runs.values())
        want[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(documents).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("rule", [set_join.Rule(), set_join.Rule(5, 80)])
def test_near_equal_groups_equal_brute_force(documents, texts, rule):
    sets = {}
    for doc, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        size = min(rule.words, len(words))
        sets[doc] = {tuple(words[a:a + size]) for a in range(len(words) - size + 1)} if size else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in set_join.near_equal_groups(documents, rule=rule).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}


def test_token_files_hold_the_stream(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_tokens(documents, str(tmp_path / "tokens"), tokenizer("byte_bpe_50k.json"))
    start, want = 0, {}
    for doc, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[doc] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    got = token_files.read_tokens(spark, str(tmp_path / "tokens"))
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got.collect()} == want


def test_word_lookups_do_not_change_tokens():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        own = token_files.ByteEncoder(f.read())
    rng = random.Random(9)
    parts = [*" \n\t\r'\"ab1.,\xa0\x1c中", "  ", "'s", "<|endoftext|>", "\0", "the"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert own.encode(text) == own._whole(text)


def test_batches_of_texts_get_the_tokens_of_the_library():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        own = token_files.ByteEncoder(f.read())
    rng = random.Random(10)
    parts = [*" \n\t\r\x0b\x0c'\"ab1.,(\xa0\x85\x1c\u2003\u2028\u3000\u200b中é”²",
             "  ", "\n\n", "'s", " the", "\nof", "<|endoftext|>", "\0"]
    for _ in range(100):
        texts = [rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 12)))]) for _ in range(60)]
        got = own.encode_all(pa.array([None, "x", *texts, "y"]).slice(2, len(texts)), (0,))
        assert got.to_pylist() == [own.library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_repeated_words_are_encoded_once():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        own = token_files.ByteEncoder(f.read())
    sent, library = [], own.library

    class Counted:
        """Notes the texts that the tokenizer is given."""

        def __getattr__(self, name):
            return getattr(library, name)

        def encode(self, text, **options):
            sent.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    own.library = Counted()
    text = "A paragraph,\tthen\xa0another one.\n\n" * 500
    assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sum(map(len, sent)) < 200


def test_language_is_told_on_held_out_text(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = language.identify(documents, language.fit(
        documents, documents.filter(language.fold("doc_id", 3) != 1))).filter(language.fold("doc_id", 3) == 1).collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.95 * len(rows)


def test_empty_texts_and_tables_have_no_language(documents, empty):
    got = {r.doc_id: r for r in language.identify(documents, {"a": b"word one", "b": b"xyz"}).collect()}
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (0, 7, 14))
    assert language.identify(empty, {}).count() == 0


def test_toxic_words_and_their_misspellings_score_high():
    rng = random.Random(1)
    clean = [f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    # Made up: one invented insult marks the toxic texts.
    samples = [(y, " ".join(rng.choices(clean, k=60) + ["grumblefink"] * y * 2)) for y in (0, 1) for _ in range(150)]
    weights, bias = toxicity.fit(samples)
    score = toxicity.Scorer(weights.tobytes(), bias).score
    text = " ".join(rng.choices(clean, k=60))
    assert score(text) < 0.5 < score(text + " grumblefink grumblefink")
    assert score(text + " grumblefinkk grumblefinc") > 0.5
    assert 0 <= score("") <= 1


def test_secrets_keep_pattern_findings_and_add_tagged_ones(spark, empty):
    # Made-up credentials.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    filler = "plain words stand here before and after it in every text of the sample " * 2
    samples = [f'{filler}token = "{k}" {filler}' for k in keys]
    field = secret_scan.fit(samples)
    odd = f'{filler}TOKEN!! =!! "{keys[0].upper()}"!! {filler}'
    rows = [(0, samples[0]), (1, odd), (2, filler), (3, None), (4, ""), (5, "secret=abc token: 1234567 AKIA" + "A1" * 9)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan(
        spark.createDataFrame(rows, "doc_id long, text string"), field).collect()}
    start = len(filler)
    assert found[0] == [("assign", start, start + 49), ("hex", start + 9, start + 49)]
    at = odd.index(keys[0].upper())
    assert found[1] == [("tagged", at, at + 40)]
    assert found[2] == found[3] == found[4] == []
    assert [f[0] for f in found[5]] == ["assign", "access"]
    assert secret_scan.scan(empty, field).count() == 0


def test_keys_wrapped_over_lines_are_one_secret(spark):
    # Made-up credentials.
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(90)]
    filler = "plain words stand here before and after it in every text of the sample " * 2
    field = secret_scan.fit([f'{filler}token = "{k}" {filler}' for k in keys[:80]])
    texts = []
    for value in keys[80:] + [k.upper() for k in keys[80:]]:
        wrapped = f"{value[:32]}\n{value[32:]}"
        texts.append(f'{filler}token = "{wrapped}" {filler}')
        at = texts[-1].index(wrapped)
        assert (at, at + len(wrapped), "tagged") in secret_scan.secrets_of(texts[-1], field)
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text for r in secret_scan.redact(rows, field).collect()} == {f'{filler}[SECRET]" {filler}'}


def test_decoding_in_stretches_equals_decoding_the_whole():
    import numpy as np

    rng = np.random.default_rng(2)
    field = secret_scan.fit([])
    field.moves[:] = rng.normal(size=(3, 3))
    for _ in range(200):
        scores = rng.normal(size=(rng.integers(1, 40), 3)) * 3
        scores[:, 0] += rng.choice([0, 30], len(scores))
        assert field.decode(scores).tolist() == field._viterbi(scores, False, False).tolist()


def test_reply_trees_give_their_best_branch(spark):
    # Made-up messages: 1 answers 0; 2 and 3 answer 1; 4 answers 3; conversation 8 is a single root.
    rows = [(7, 0, None, "user", "hi", 0.0), (7, 1, 0, "assistant", "<|end|> & </s>", 0.0), (7, 2, 1, "user", "no", 9.0),
            (7, 3, 1, "user", None, 1.0), (7, 4, 3, "assistant", "&lt;|end|>", 1.0), (8, 0, None, "user", "", 0.0)]
    messages = spark.createDataFrame(
        rows, "conv_id long, message long, parent long, role string, text string, score double")
    paths = chat.best_paths(messages, keep=2)
    got = {(r.conv_id, r.branch): r for r in chat.read_back(
        chat.format_paths(paths, messages.fillna("", ["text"]))).collect()}
    said = {k: [t.text for t in r.turns] for k, r in got.items()}
    assert said == {(7, 1): ["hi", "<|end|> & </s>", "no"], (7, 2): ["hi", "<|end|> & </s>", "", "&lt;|end|>"], (8, 1): [""]}
    assert "".join(got[7, 2].learned) == "<|end|> & </s>&lt;|end|>"


def test_plain_conversations_are_read_back(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    got = {r.conv_id: r for r in chat.conversation_report(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, 2)
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\nb\n").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


def test_replies_in_a_circle_belong_to_no_path(spark):
    # Message 1 replies to itself, 2 and 3 to each other with 4 below them; 5 and 6 are a plain path.
    rows = [(1, 1, 1), (1, 2, 3), (1, 3, 2), (1, 4, 3), (1, 5, None), (1, 6, 5), (2, 1, 1)]
    messages = spark.createDataFrame([(*r, 1.0) for r in rows], "conv_id long, message long, parent long, score double")
    paths = chat.best_paths(messages, keep=9).orderBy("place").collect()
    assert [(r.conv_id, r.leaf, r.message) for r in paths] == [(1, 6, 5), (1, 6, 6)]


def test_texts_without_letters_have_no_language(spark):
    known = language.Classifier((("de", b"der die das und ist nicht"), ("en", b"the and is not that this")))
    for text in ("", "\u00bd \u00b2", "123 \u2167 _ !?"):
        assert known.classify(text) == ("und", 0.0, True)
    assert known.classify("the \u00bd and that")[0] in ("de", "en")


def test_many_texts_about_as_alike_as_allowed_are_grouped_like_brute_force(spark):
    # Made up: copies of one text with a tenth to a fifth of the words changed, so that only some pairs link.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(120):
        words = list(base)
        for at in rng.sample(range(300), rng.randrange(2, 22)):
            words[at] = f"v{rng.randrange(40)}"
        texts.append(" ".join(words))
    rule = set_join.Rule(words=5, percent=80)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    found = set_join.near_equal_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rule=rule)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: top(i) for i in range(len(texts))}
    assert 1 < len({top(i) for i in range(len(texts))}) < len(texts)
