"""Training-text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from bookingscope.llm import (
    bpe_codec,
    chat_format,
    exact_dedup,
    language_id,
    quality_rules,
    range_coder,
    sequence_packing,
    simhash_dedup,
    substring_dedup,
    token_store,
    web_archive,
)
from bookingscope.llm.token_ids import BYTE_LEVEL_PATTERN, WordEncoder, kept_encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(7)


def prose(n, letters="abcdefgh"):
    return " ".join("".join(RANDOM.choices(letters, k=RANDOM.randint(2, 7))) for _ in range(n))


PASSAGE = prose(70)
LONG = prose(3000)
# Odd rows: null, empty, blank and very long texts, copies, near copies, shared passages, letters beyond ASCII.
TEXTS = [
    None,
    "",
    "  \n\t ",
    "",
    "one",
    "one two",
    LONG,
    LONG + " end",
    LONG.replace(" ", "\n", 40),
    *[f"{prose(30)} {PASSAGE}\n{prose(20)}" for _ in range(6)],
    *[PASSAGE] * 4,
    PASSAGE.upper(),
    "é ß 日本語 a b  c",
    *[prose(200) for _ in range(5)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 3, text, "en", 1, "x") for n, text in enumerate(TEXTS)]
    # The last two columns clash with names that the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, digest string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_copies_keep_the_largest_id(docs, no_docs):
    groups = defaultdict(list)
    for n, text in enumerate(TEXTS):
        groups[text or ""].append(3 * n)
    for most in (2, 1000):
        found = {row.doc_id: row for row in exact_dedup.group_copies(docs, most).collect()}
        assert len(found) == len(TEXTS)
        for text, ids in groups.items():
            for doc_id in ids:
                row = found[doc_id]
                assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), doc_id == max(ids))
                assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.group_copies(no_docs).count() == 0


def test_one_row_of_each_text_stays(spark):
    # Document 5 was loaded twice and has a second text, of which document 9 holds a copy.
    rows = [(5, "a"), (5, "a"), (2, "a"), (5, "b"), (9, "b"), (None, "b"), (None, "c"), (None, "c"), (3, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(row.doc_id, row.text or "") for row in exact_dedup.drop_copies(table).collect()]
    assert Counter(found) == Counter([(5, "a"), (9, "b"), (None, "c"), (3, "")])


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowded", [3, 1000])
def test_near_fingerprints_are_connected(spark, distance, crowded):
    values = [RANDOM.getrandbits(64) for _ in range(30)]
    for _ in range(150):
        flipped = RANDOM.choice(values)
        for bit in RANDOM.sample(range(64), RANDOM.randint(1, 4)):
            flipped ^= 1 << bit
        values.append(flipped)
    fps = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    root = {fp: fp for fp in fps}

    def top(fp):
        while root[fp] != fp:
            fp = root[fp]
        return fp

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= distance if a ^ b >= 0 else ((a ^ b) + 2**64).bit_count() <= distance:
                root[max(top(a), top(b))] = min(top(a), top(b))
    table = spark.createDataFrame([(fp,) for fp in fps], "fp long")
    links = simhash_dedup.near_pairs(table, distance, crowded)
    found = {row.node: row.root for row in simhash_dedup.connected_components(links).collect()}
    assert {fp: found.get(fp, fp) for fp in fps} == {fp: top(fp) for fp in fps}


def test_near_duplicate_groups_of_odd_texts(docs, no_docs):
    rows = {row.doc_id: row for row in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert {rows[n].component_id for n in (0, 3, 6, 9)} == {0}
    assert rows[0].fingerprint == "0" * 16
    assert rows[18].component_id == rows[24].component_id == 18  # differ in white space only
    assert simhash_dedup.drop_near_duplicates(no_docs).count() == 0


def test_repeated_passages_match_brute_force(docs, no_docs):
    words = {3 * n: WORD.findall(text or "") for n, text in enumerate(TEXTS)}
    first = {}
    for doc_id, of in words.items():
        for n in range(len(of) - 49):
            first.setdefault(tuple(of[n : n + 50]), doc_id)
    found = substring_dedup.remove_repeated_passages(docs).withColumn("kept", substring_dedup.kept_words_digest())
    rows = {row.doc_id: row for row in found.collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, of in words.items():
        gone = [False] * len(of)
        for n in range(len(of) - 49):
            if first[tuple(of[n : n + 50])] < doc_id:
                gone[n : n + 50] = [True] * 50
        kept = " ".join(word for word, dropped in zip(of, gone, strict=True) if not dropped)
        row = rows[doc_id]
        assert (row.n_words, row.n_removed, row.kept) == (len(of), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert substring_dedup.cut_repeated_passages(docs).columns == docs.columns
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0


def test_rows_that_share_a_doc_id_are_judged_apart(spark):
    early, late, other = f"{PASSAGE} {prose(400)}", f"{prose(5)} {PASSAGE}", prose(90)
    rows = [(1, early), (7, late), (7, other), (7, late), (7, None), (None, late)]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    found = substring_dedup.remove_repeated_passages(rows).select("doc_id", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == Counter([(1, 470, 0), (7, 75, 70), (7, 75, 70), (7, 90, 0), (7, 0, 0), (None, 75, 0)])
    assert substring_dedup.cut_repeated_passages(rows).count() == 6
    # One text of document 7 repeats an earlier document, the other stands alone.
    near = spark.createDataFrame([(1, early), (7, early), (7, other), (None, other)], "doc_id long, text string")
    assert {row.text for row in simhash_dedup.drop_near_duplicates(near).collect()} == {early, other}


def test_codec_agrees_with_the_library_and_round_trips(docs, no_docs):
    ranks = bpe_codec.read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for size in ({}, {"chunk": 700, "overlap": 40}, {"chunk": 50, "overlap": 5}):
        rows = bpe_codec.decode_ids(bpe_codec.encode_texts(docs, ranks, **size), ranks).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            text = TEXTS[row.doc_id // 3] or ""
            assert row.ids == library.encode_ordinary(text)
            assert bytes(row.decoded) == text.encode()
    assert bpe_codec.round_trip_digests(no_docs, ranks).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_apart_give_the_ids_of_the_whole(name):
    encoder = WordEncoder(tokenizer_file(name))
    odd = ["".join(RANDOM.choices(" \n\tab'sé.,1 　!İΣ́\x1c", k=RANDOM.randint(1, 40))) for _ in range(3000)]
    for text in [*odd, *TEXTS, "<|endoftext|> a", "don't, it's. x", "a  b", " a"]:
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_languages_are_told_apart_on_held_out_texts(spark, no_docs):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(n, prose(RANDOM.randint(4, 60), alphabets[lang]), lang) for n in range(100) for lang in alphabets]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)] + [(900, None, "aa"), (901, "12 !? ½", "aa"), (902, "abba", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language_id.identify_held_out(table).collect()}
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert found[902].lang_pred in alphabets
    tested = [(lang, found[n].lang_pred) for n, text, lang in rows[:300] if found[n].held_out]
    assert len(tested) > 30 and sum(a == b for a, b in tested) >= 0.95 * len(tested)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language_id.identify_held_out(no_docs).count() == 0


def test_quality_counts_and_verdict(spark, docs, no_docs):
    junk = " ".join(f"{word}***" for word in prose(120).split())
    rows = [(n, prose(120) if n % 2 else junk) for n in range(40)] + [(100, "a b c\na b c\n" * 20), (101, f"Head\n{prose(90)}\nHead")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(30)] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = quality_rules.train_from_labels(table, labels)
    found = {row.doc_id: row for row in quality_rules.judge_quality(table, field).collect()}
    assert [found[n].kept for n in range(40)] == [bool(n % 2) for n in range(40)]
    assert (found[100].n_dup_lines, found[100].n_repeat_words, found[100].base_failed) == (39, 120, True)
    assert (found[101].n_dup_lines, found[101].kept) == (1, True)
    assert quality_rules.train_from_labels(table, labels.limit(0)) == quality_rules.UNTRAINED
    for row in quality_rules.judge_quality(docs, quality_rules.UNTRAINED).collect():
        text = TEXTS[row.doc_id // 3] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {n + k for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert quality_rules.judge_quality(no_docs, field).count() == 0


def test_good_documents_without_a_doc_id_stay(spark):
    good, other, poor = prose(120), prose(120), "a b c\n" * 40
    table = spark.createDataFrame([(None, good), (None, poor), (4, other), (4, poor)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.drop_low_quality(table, labels)
    assert Counter(map(tuple, judged.collect())) == Counter([(None, good), (4, other)])
    assert Counter(map(tuple, exact_dedup.drop_copies(judged).collect())) == Counter([(None, good), (4, other)])


def test_viterbi_finds_the_best_sequence():
    from itertools import product

    generator = np.random.default_rng(3)
    for _ in range(50):
        scores, moves = generator.normal(size=(6, 2)), generator.normal(size=(2, 2))

        def value(labels, scores=scores, moves=moves):
            return scores[range(6), labels].sum() + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False))

        assert quality_rules.viterbi(scores, moves).astype(int).tolist() == list(max(product((0, 1), repeat=6), key=value))


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 9000])
def test_range_coder_round_trip(size):
    generator = np.random.default_rng(size)
    for ids in (generator.integers(0, 1 << 18, size), generator.integers(0, 3, size), generator.zipf(1.4, size) % 50000):
        assert range_coder.decode_frame(range_coder.encode_frame(ids)).tolist() == ids.tolist()


def test_range_coder_notices_damage():
    frame = bytearray(range_coder.encode_frame(np.arange(3000)))
    frame[200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode_frame(bytes(frame))
    with pytest.raises(ValueError, match="below"):
        range_coder.encode_frame(np.array([1 << 18]))


def test_range_coder_predicts_from_the_ids_before():
    ids = np.tile(np.random.default_rng(5).integers(0, 50_000, 64), 640)
    assert len(range_coder.encode_frame(ids)) < len(ids) / 8  # one bit an id, though all 64 are equally frequent


def test_every_block_of_a_frame_knows_what_follows_an_id():
    ids = np.tile(np.random.default_rng(6).permutation(50_000)[:1000], 200)
    frame = range_coder.encode_frame(ids)
    assert len(frame) < len(ids) / 8  # each id occurs at most twice in a block, too rarely to learn it there
    assert range_coder.decode_frame(frame).tolist() == ids.tolist()


def test_range_coder_notices_a_damaged_head():
    frame = bytearray(range_coder.encode_frame(np.arange(3000)))
    frame[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode_frame(bytes(frame))


def test_words_around_a_line_end_are_known_one_by_one():
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    text = "the first line.\n\nAnother, longer\none"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text).ids
    assert {"line", "longer"} <= encoder.words.keys()


def test_words_stay_known_to_later_tasks_of_a_worker():
    definition = tokenizer_file("byte_bpe_50k.json")
    kept_encoder(definition).encode("some words")
    assert "words" in kept_encoder(definition).words


def test_token_files_hold_documents_in_order(spark, docs, no_docs, tmp_folder):
    definition = tokenizer_file("byte_bpe_50k.json")
    token_store.write_tokens(docs, definition, f"{tmp_folder}/tokens")
    rows = sorted(token_store.read_tokens(spark, f"{tmp_folder}/tokens").collect(), key=lambda row: row.doc_id)
    encoder, start = WordEncoder(definition), 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist() + [0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    assert token_store.store_and_read(no_docs, definition).count() == 0


def test_packing_fills_sequences_without_gaps(spark, docs, no_docs):
    packed = sequence_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 64).toPandas()
    assert not packed.duplicated(["doc_id", "piece"]).any()
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    assert sequence_packing.pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_pieces_of_one_length_are_numbered_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "NUMBERED_AT_ONCE", 5)
    lengths = F.when(F.col("id") < 900, 3).otherwise(F.col("id") % 10 + 1).cast("long")
    # The last ten rows occur twice.
    ids = spark.range(1000).unionByName(spark.range(990, 1000))
    pieces = ids.select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), lengths.alias("length"))
    packed = sequence_packing.pack_pieces(pieces, 10).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.doc_id) == sorted([*range(1000), *range(990, 1000)])
    for _, sequence in packed.groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 10


def test_fullest_combination_is_optimal():
    for _ in range(100):
        counts = {RANDOM.randint(1, 40): RANDOM.randint(1, 3) for _ in range(5)}
        room, sums = RANDOM.randint(0, 60), {0}
        for length, n in counts.items():
            sums = {total + k * length for total in sums for k in range(n + 1)}
        taken = sequence_packing.fullest_combination(counts, room)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(total for total in sums if total <= room)


def test_conversations_read_back_exactly(spark):
    odd = [None, "", "\\", "####", "### user: x</turn>\n", "<\\/turn></turn>", "a\\#", "é: \n"]  # made-up control strings
    rows = [(c, t, role, RANDOM.choice(odd)) for c in range(20) for t, role in enumerate(["system", "user", "assistant", None, "a: \\b"])]
    rows += [(3, 1, "user", "x"), (3, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat_format.format_conversations(chat_format.chains(turns))
    read = written.select(
        "tree_id", chat_format.read_turns(F.col("formatted")), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "", r[3] is not None, r[3] or "")):
        expected[conv].append((role or "", text or ""))
    for conv, found, loss in read.collect():
        assert [tuple(turn) for turn in found] == expected[conv]
        assert loss == "".join(text for role, text in expected[conv] if role == "assistant")
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (None, 3, "user", "c"), (0, 1, "user", "d")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat_format.format_conversations(chat_format.chains(turns)).collect()
    assert {row.tree_id: row.formatted for row in written} == {
        None: "### user: a</turn>\n### assistant: b</turn>\n### user: c</turn>\n",
        0: "### user: d</turn>\n",
    }
    assert {row.conv_id: row.n_turns for row in chat_format.conversation_digests(turns).collect()} == {None: 3, 0: 1}


def test_best_branch_of_a_reply_tree(spark):
    # Tree 1: 1 -> 2 -> 4 and 1 -> 3, where 3 scores highest.  Tree 2 is a circle with a tail.
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 1.0), (2, 1, 2, 0.0), (2, 2, 1, 0.0), (2, 3, 1, 0.0), (3, 8, 7, None)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, score double")
    messages = messages.withColumn("role", F.lit("user")).withColumn("text", F.col("node_id").cast("string"))
    found = {(r.tree_id, r.branch): r.formatted for r in chat_format.format_conversations(messages, branches=2).collect()}
    assert found == {
        (1, 1): "### user: 1</turn>\n### user: 3</turn>\n",
        (1, 2): "### user: 1</turn>\n### user: 2</turn>\n### user: 4</turn>\n",
        (3, 1): "### user: 8</turn>\n",
    }


def test_arc_files_become_warc_files(spark, tmp_folder):
    def record(line, body):
        return f"{line} {len(body)}\n".encode() + body + b"\n"

    one = record("filedesc://a 0.0.0.0 20200101 text/plain", b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n")
    two = record("filedesc://b 0.0.0.0 20200101 text/plain 200 - - 0 b", b"2 0 Test\n")
    page = b"HTTP/1.1 200 OK\r\nX-Archive-Rank: %d\r\n\r\n"
    odd = b"http://x/ 1.1.1.1 20200101 text/html 5\n\r\n\r\nWARC/1.0"  # a payload that looks like headers
    one += record("http://a/b c 1.1.1.1 20200102030405 text/html", page % 5 + odd) + record("http://e 1.1.1.1 2020 text/html", page % 6)
    two += record("http://a 1.1.1.1 20200102030405 text/html 200 - - 0 b", page % 4 + odd)
    archives = spark.createDataFrame([("a", one), ("b", two), ("c", b"")], "path string, content binary")
    rows = {row["rank"]: row for row in web_archive.convert_archives(archives, f"{tmp_folder}/warc").collect()}
    assert {rank: (row.record_type, row.refers_to, row.payload_bytes) for rank, row in rows.items()} == {
        4: ("response", None, len(odd)),
        5: ("revisit", 4, len(odd)),
        6: ("response", None, 0),
    }
    assert rows[5].url == "http://a/b c" and rows[5].payload_digest == rows[4].payload_digest == web_archive.payload_digest(odd)
    with pytest.raises(ValueError, match="cut off"):
        list(web_archive.arc_records(one[:-5]))


def test_headers_with_bare_line_feeds_end_at_the_blank_line(spark, tmp_folder):
    def record(url, block):
        return f"{url} 1.1.1.1 20200102030405 text/html {len(block)}\n".encode() + block + b"\n"

    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    content = f"filedesc://a 0.0.0.0 20200101 text/plain {len(about)}\n".encode() + about + b"\n"
    # Made-up pages; the second has a blank line of the other kind in its payload.
    pages = {1: b"<p>one", 2: b"<p>two\r\n\r\n<p>more"}
    for rank, page in pages.items():
        content += record(f"http://{rank}", b"HTTP/1.0 200 OK\nX-Archive-Rank: %d\n\n" % rank + page)
    archives = spark.createDataFrame([("a", content)], "path string, content binary")
    rows = {row["rank"]: row for row in web_archive.convert_archives(archives, f"{tmp_folder}/warc").collect()}
    assert {rank: (row.record_type, row.payload_bytes, row.payload_digest) for rank, row in rows.items()} == {
        rank: ("response", len(page), web_archive.payload_digest(page)) for rank, page in pages.items()
    }


def test_each_warc_record_can_be_read_from_its_own_offset(spark, tmp_folder):
    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    content = f"filedesc://a 0.0.0.0 20200101 text/plain {len(about)}\n".encode() + about + b"\n"
    # Made-up pages of equal rank; every third has the same text.
    for n in range(30):
        block = b"HTTP/1.0 200 OK\r\nX-Archive-Rank: 1\r\n\r\n<p>%d" % (n if n % 3 else 0)
        content += f"http://{n} 1.1.1.1 20200102030405 text/html {len(block)}\n".encode() + block + b"\n"
    archives = spark.createDataFrame([("a", content)], "path string, content binary")
    web_archive.write_warc(web_archive.read_arc(archives), f"{tmp_folder}/small", file_bytes=2000)
    files = sorted(Path(f"{tmp_folder}/small").iterdir())
    assert len(files) > 1 and all(file.name.endswith(".warc.gz") for file in files)
    records = []
    for file in files:
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            records += web_archive.warc_records(member.decompress(rest))
            rest = member.unused_data
    fields = {fields["WARC-Target-URI"]: fields for fields, _ in records}
    assert len(records) == len(fields) == len({f["WARC-Record-ID"] for f in fields.values()}) == 30
    revisits = {url for url, f in fields.items() if f["WARC-Type"] == "revisit"}
    assert revisits == {f"http://{n}" for n in range(3, 30, 3)}
    assert {fields[url]["WARC-Refers-To"] for url in revisits} == {fields["http://0"]["WARC-Record-ID"]}
    with pytest.raises(FileExistsError):
        web_archive.write_warc(web_archive.read_arc(archives), f"{tmp_folder}/small")
    assert web_archive.convert_archives(archives.limit(0)).count() == 0
