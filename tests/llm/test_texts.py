"""Quality rules, fingerprints, licences, languages and encodings of single texts."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import fingerprints, language, licenses, pieces, quality, token_files, words


def counts_of(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(documents):
    judged = quality.clean_documents(documents).collect()
    assert len(judged) == documents.count()
    for r in judged:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_of(r.text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_lines_are_judged_one_by_one(spark):
    prose = "A plain sentence stands here with enough words to say something."
    lines = {"Home | News | Sport | About us": False, "All rights reserved.": False, "no end": False, "$$ %% && ** ##.": False, prose: True, "": True}
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in frame.select("line", quality.line_passes(F.col("line"))).collect()} == lines
    texts = spark.createDataFrame([(prose + "\nAll rights reserved.",), ("Home | News | Sport | About us\n" * 3 + "Ten words " * 9,)], "text string")
    first, second = quality.clean_documents(texts).collect()
    assert first.clean_text == prose and first.kept
    assert not second.kept


def test_wrapped_prose_and_other_scripts_are_kept(spark):
    wrapped = "\n".join(["This made up paragraph is wrapped at a fixed width, so most of", "its lines end in the middle of a sentence and only the last of", "them has a full stop."])
    texts = {
        wrapped + "\n\nAnother one follows here.": True,
        "यह एक बनाया हुआ वाक्य है जो परीक्षण के लिए यहाँ लिखा गया है।": True,
        "هذا نص صغير كتب هنا من اجل الاختبار فقط وليس له معنى اخر؟": True,
        "Home | News | Sport | About us\n \t\n" + "Words without an end go on and on here\n\n" * 3: False,
    }
    frame = spark.createDataFrame([(t, 5) for t in texts], "text string, n_words int")
    found = quality.clean_documents(frame)
    assert {r.text: r.kept for r in found.collect()} == texts
    assert [r.clean_text for r in found.where("kept").collect()] == [t for t, kept in texts.items() if kept]


def test_filtering_verdicts_computes_counts_once(documents):
    plan = quality.clean_documents(documents).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") <= quality.clean_documents(documents)._jdf.queryExecution().optimizedPlan().toString().count("xxhash64")


def test_fingerprints_ignore_order_and_follow_changes(spark):
    rows = [("One here. Two.\nThree.", "Three.\nOne here. Two.", "Three.", "One here. Two."), (None, "", "a", "b")]
    frame = spark.createDataFrame(rows, "a string, b string, part string, rest string")
    a, b, part, rest = (fingerprints.fingerprint(F.col(c)) for c in frame.columns)
    first, second = frame.select(
        (a == b).alias("equal"),
        (fingerprints.with_paragraphs(rest, part) == a).alias("added"),
        (fingerprints.without_paragraphs(a, part) == rest).alias("taken"),
        fingerprints.likeness(a, b).alias("same"),
        fingerprints.likeness(part, rest).alias("other"),
    ).collect()
    assert first.equal and first.added and first.taken and first.same == 1.0 and first.other < 0.6
    assert second.equal


def test_licence_notices(spark):
    mit = licenses.standard_notices()["MIT"][-1]
    edited = mit.replace("free of charge", "without charge").replace("documentation", "accompanying documentation")
    rows = [(0, f"Some words. {mit} Others."), (1, edited), (2, "The license of this text is to be found elsewhere."), (3, None), (4, "Intro.\nReleased under the MIT License.\nEnd.")]
    got = {r.i: r.n for r in spark.createDataFrame(rows, "i int, text string").select("i", licenses.find_notices(F.col("text")).alias("n")).collect()}
    assert got[0][0].coverage == 1.0 and rows[0][1][got[0][0].start : got[0][0].end] == mit
    assert got[1][0].license == "MIT" and 0.8 <= got[1][0].coverage < 1
    assert got[2] == got[3] == []
    assert rows[4][1][got[4][0].start : got[4][0].end] == "Released under the MIT License."


def test_licences_get_their_own_name_or_none(spark):
    full = {name: texts[-1] for name, texts in licenses.standard_notices().items() if len(texts[-1]) > 150}
    apache = full["Apache-2.0"]
    rows = [(name, text) for name, text in full.items()] + [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-SA-4.0", "Released under CC BY-SA 4.0."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
        ("MIT", "Released under the MIT License."),
        (None, apache.replace("2.0", "3.1")),
        (None, full["BSD-3-Clause"].split("\n")[0]),
        (None, "Licensed under the Ordinary Sample License, version 2."),
    ]
    frame = spark.createDataFrame([(i, f"Some words before. {text} And after.") for i, (_, text) in enumerate(rows)], "i int, text string")
    for r in frame.select("i", licenses.find_notices(F.col("text")).alias("n")).collect():
        assert [n.license for n in r.n] == [rows[r.i][0]] * (rows[r.i][0] is not None), rows[r.i]
    own = licenses.notices_of_table(spark.createDataFrame([("House", "This text may be read aloud in any house that has a garden.")], "license string, text string"))
    (found,) = spark.sql("SELECT 'Note: this text may be read aloud in any house that has a garden!' AS t").select(licenses.find_notices(F.col("t"), own)).first()
    assert found[0].license == "House"


def test_language_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_languages(documents).where("held_out AND lang IS NOT NULL")
    right, all_ = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * all_


def test_every_language_is_learned(spark):
    """Invented words: many in one language, one text copied often in another, few and unbroken ones in the last."""
    rows = [("aa", " ".join(f"w{i}x{j}" for j in range(20))) for i in range(300)]
    rows += [("bb", "one text in many copies")] * 500 + [("bb", f"other text {i}") for i in range(40)]
    rows += [("zz", "\u4e00\u4e8c\u4e09" * 5), ("zz", "\u56db\u4e94\u516d" * 5)]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    sample = language.sample_texts(frame, 30).collect()
    assert Counter(r.lang for r in sample) == {"aa": 14, "bb": 14, "zz": 2}
    assert len({r.text for r in sample}) == 30
    assert language.train_tagger(frame, 30, 60, steps=1).labels == ["aa", "bb", "zz"]


def test_language_gradients_follow_the_loss():
    tagger = language.ByteTagger(["x", "y"], seed=2)
    words, targets = [b"abab", b"cd", b"ab", b"dcdc"], np.array([0, 1, 0, 1])
    tagger.train(words, targets, np.ones(4), steps=60)
    assert (tagger.label_sums(words).argmax(1) == targets).all()


def test_texts_without_a_language(documents, nothing):
    found = {r.doc_id: r for r in language.identify_languages(documents).collect()}
    assert {r.doc_id for r in found.values() if r.lang_pred == "und"} == {i for i, r in found.items() if not re.search(r"[^\W\d_]", r.text or "")}
    assert language.identify_languages(nothing).count() == 0


def test_pieces_round_trip_and_best_row():
    made = pieces.Pieces([*(f"<{b}>" for b in range(256)), "▁a", "b", "ab", "▁ab", "é"], [0.0] * 256 + [-1.0, -1.0, -1.5, -3.0, -1.0], list(range(256)))
    assert made.best(b" ab") == [256, 257]
    for word in (b" ab", b"abab", " éx".encode(), b"\xff", "▁".encode()):
        assert made.best_of_all([word]) == [array("i", made.best(word)).tobytes()]


def test_pieces_of_documents(documents, nothing):
    encoded = pieces.encode_documents(documents, pieces.model_path()).collect()
    assert all(r.round_trip for r in encoded)
    assert [r.ids for r in encoded if r.text is None] == [None]
    assert pieces.encode_documents(nothing, pieces.model_path()).count() == 0


def test_one_worker_encodes_and_decodes_a_text(documents):
    model = pieces.Pieces.load(pieces.model_path())
    encoded = pieces.encode_documents(documents, pieces.model_path())
    assert encoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    back = encoded.select("text", pieces.decode(F.col("ids"), model).alias("back")).collect()
    assert all(r.text == r.back for r in back)


def test_words_of_many_texts_are_looked_up_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    texts = ["One, two\x0b one.", "", "  \n", " \u00c9t\u00e9\xa0two ", "<|x|> One,"]
    distinct, at, counts = tokenizer.words_of_all(texts)
    assert len(distinct) == len(set(distinct))
    apart = [b"".join(tokenizer.ids(tokenizer.words(t))) for t in texts]
    assert words.side_by_side(tokenizer.ids(distinct), at, counts) == apart


def test_token_files_hold_the_tokenizer_s_ids(spark, documents, nothing, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    odd = ["ÀÉß naïve", "don't it's1234 ½ a²b", "ΣΑΣ İstanbul", "x<|endoftext|>y", "é ab́c", "日本語 ''s", "\x1cab a\xa0b µm ªº"]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    token_files.write_token_files(documents.select("doc_id", "text").union(extra), f"{scratch}/ids", definition)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_str(definition), 0
    rows = documents.select("doc_id", "text").union(extra).collect()
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_other_tokenizers_take_whole_texts():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    ours, theirs = token_files.WordTokenizer(definition), Tokenizer.from_str(definition)
    for text in ("Two  words, and\nmore.", "don't"):
        (ids,) = ours.ids(ours.words(text))
        assert np.frombuffer(ids, np.uint32).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_long_words_are_cut_between_characters():
    text = "\u4e00" * 30 + " ab " + "\u00e9" * 13
    pieces = language.word_pieces(text.encode())
    assert b"".join(pieces).decode() == text.replace(" ", "") and max(map(len, pieces)) <= language.SPAN
    assert all(piece.decode() for piece in pieces)


def test_blocks_decode_from_every_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 5000
    values, counts = np.unique(ids, return_counts=True)
    table = token_files.Frequencies.of_counts(values, counts)
    packed = token_files.pack_block(7, [3, 4], [ids[:10].astype("<u4").tobytes(), ids[10:].astype("<u4").tobytes()], table)
    ((start, documents, lengths, read),) = token_files.unpack_blocks(packed + b"\n", table)
    assert (start, documents.tolist(), lengths.tolist()) == (7, [3, 4], [10, 299_990])
    assert (read == ids).all()
