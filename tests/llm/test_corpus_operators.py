"""The corpus operators on small rows made up here, against plain Python."""

import base64
import gc
import hashlib
import os
import random
import re
import weakref
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillstar.llm import decontaminate, language, mixing, near_duplicates, quality, repeated_text, secrets, suffixes, token_files, toxicity, warc
from tillstar.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, kept string, document int"
WORDS = "alpha beta gamma delta river stone cloud paper green window market silver garden bridge".split()


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, blanks, copies, repeated rows, ties of ids and a very long text."""
    base = _prose(1, 120)
    texts = [
        (0, base), (1, base), (1, base), (2, base + " one more word"), (3, None), (4, ""), (5, " \n\t "), (6, "a b"),
        (7, "A  b"), (8, _prose(2, 30_000)), (9, "x" * 300), (10, "y" + "x" * 300), (None, _prose(3, 40)), (11, "é " * 60),
        (12, _prose(4, 60) + "\n" + _prose(4, 60)), (12, _prose(5, 50)),
    ]
    sources = ["a", None, "b"]
    return [(i, text, None if n % 5 == 0 else "en", sources[n % 3], "x", 1) for n, (i, text) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _measures(text):
    words, at = _words(text), {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if _words(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counts(spark, documents, nothing):
    judged = quality.judge(documents.select(F.col("text").alias("document"), "text", "lang", "source"), Scratch(spark, "t")).collect()
    assert len(judged) == documents.count()
    for row in judged:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _measures(row.document)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
    assert quality.keep_good(documents, Scratch(spark, "t")).columns == documents.columns
    assert quality.keep_good(nothing, Scratch(spark, "t")).count() == 0


def test_quality_limits_follow_the_group(spark):
    plain = [(i, _prose(i, 60), "en", "prose") for i in range(300)]
    tables = [(i + 300, _prose(i, 60).replace(" ", " | "), "en", "tables") for i in range(300)]
    odd = [(900, _prose(7, 60).replace(" ", " | "), "en", "prose")]
    rows = spark.createDataFrame(plain + tables + odd, "document long, text string, lang string, source string")
    rejected = quality.judge(rows, Scratch(spark, "t")).where("not kept").select("document").collect()
    assert [row.document for row in rejected] == [900]


def _shingle_set(text):
    words = _words((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark, nothing):
    draw, texts = random.Random(3), []
    for family in range(12):
        words = _prose(100 + family, 80).split()
        for _ in range(8):
            copy = [w if draw.random() > 0.02 * (family % 4) else "changed" + str(draw.randrange(999)) for w in words]
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one two", "One  two", _prose(9, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, root = [_shingle_set(t) for t in texts], list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.group(rows.select(F.struct("*").alias("document")), Scratch(spark, "t")).collect()
    assert {r.document.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }
    assert near_duplicates.keep_one_of_each(nothing, Scratch(spark, "t")).count() == 0


def test_one_of_each_group_stays_also_among_repeated_rows(spark, documents):
    kept = near_duplicates.keep_one_of_each(documents, Scratch(spark, "t"))
    ids = [row.doc_id for row in kept.collect()]
    assert kept.columns == documents.columns and ids.count(0) == 1 and not {1, 2} & set(ids)


def test_near_duplicates_leave_less_behind_than_they_read(spark, tmp_path):
    def stored(folder):
        return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet") if path.is_file())

    texts = [(i, _prose(i, 300)) for i in range(400)]
    spark.createDataFrame(texts, "doc_id long, text string").write.option("compression", "snappy").parquet(f"{tmp_path}/documents")
    scratch = Scratch(spark, "t")
    assert near_duplicates.keep_one_of_each(spark.read.parquet(f"{tmp_path}/documents"), scratch).count() == 400
    assert stored(scratch.folder) < stored(tmp_path)


def test_decontamination_finds_planted_items_only(spark, documents, nothing):
    items = [(i, _prose(500 + i, 40) + ". " + _prose(600 + i, 6) + ".") for i in range(40)] + [(90, None), (91, ""), (92, "two words")]
    texts = [(i, _prose(i, 300) + " " + items[i][1] + " " + _prose(i + 50, 300)) for i in range(20)]
    texts += [(i, _prose(i, 600)) for i in range(20, 60)] + [(60, None), (61, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    assert decontaminate.keep_clean(documents, table).count() == documents.count()
    assert decontaminate.keep_clean(documents, table.limit(0)).count() == documents.count()
    assert decontaminate.keep_clean(nothing, table).count() == 0


def test_mix_targets_stop_at_two_epochs():
    assert mixing.targets([100, 100, 100], [3, 1, 2]) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.targets([0, 10], [3, 1]) == [0, 15]
    assert mixing.targets([], []) == []


def test_mix_meets_targets_and_repeats_itself(spark, documents, nothing):
    texts = [(i, _prose(i, 5 + i % 40), ["x", "y", None][i % 3]) for i in range(900)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    first = mixing.mix(rows, Scratch(spark, "t")).collect()
    again = mixing.mix(rows.repartition(3), Scratch(spark, "t")).collect()
    assert {r.doc_id: r.taken for r in first} == {r.doc_id: r.taken for r in again}
    for source in ("x", "y", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45
        assert all(r.taken <= 2 * r["size"] for r in own)
    assert mixing.mixed(documents, Scratch(spark, "t")).columns == documents.columns
    assert mixing.mixed(nothing, Scratch(spark, "t")).count() == 0


def test_token_files_give_back_what_the_tokenizer_makes(spark, documents, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(20, "It's <|endoftext|> J̌ x 12ab"), (21, "Ünï-CODE end")]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    folder = Scratch(spark, "t").folder + "/tokens"
    token_files.write(rows, folder, file, 2)
    found = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(file)

    def checked(text):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        return len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())

    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (-1 if r.doc_id is None else r.doc_id, *checked(r.text)) for r in rows.collect()
    )
    token_files.write(nothing, folder + "-none", file, 2)
    assert token_files.read(spark, folder + "-none").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up words with endings that mark each language.
    endings = {"en": ["ing", "th", "ed"], "de": ["ung", "sch", "keit"], "fr": ["eau", "oux", "tion"], "es": ["cion", "ado", "os"]}
    draw = random.Random(5)
    texts = [(lang, " ".join(draw.choice("bdfglmnr") + draw.choice("aeiou") + draw.choice(ends) for _ in range(20))) for lang, ends in endings.items() for _ in range(60)]
    table = spark.createDataFrame(texts, "lang string, text string")
    guess = language.train(table.where(F.pmod(F.xxhash64("text"), F.lit(2)) == 0))
    right = table.select((guess["lang_pred"] == F.col("lang")).cast("int").alias("right")).agg(F.avg("right")).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string").select(guess.alias("g")).collect()
    assert {(r.g.lang_pred, r.g.score) for r in odd} == {("und", 0.0)}


def test_toxicity_learns_a_pair_of_terms(spark):
    # Made up: only both words together are toxic, either alone is fine.
    draw, texts = random.Random(6), []
    for i in range(600):
        a, b = draw.random() < 0.5, draw.random() < 0.5
        texts.append((_prose(i, 15) + " clown" * a + " neighbours" * b, int(a and b)))
    table = spark.createDataFrame(texts, "text string, toxic int")
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    score = toxicity.train(table.where(~held_out))
    wrong = table.where(held_out).select("toxic", score.alias("score")).where("(score >= 0.5) <> (toxic = 1)").count()
    assert wrong == 0
    assert spark.createDataFrame([(None,), ("",)], "text string").select(score.alias("s")).where("s between 0 and 0.5").count() == 2
    assert spark.range(1).select(F.lit("x").alias("text")).select(toxicity.train(table.limit(0))).first()[0] == 0


def test_toxicity_knows_insults_by_their_beginning(spark):
    # A made-up insult that never ends the same way twice.
    texts = [(_prose(i, 15) + f" grumpf{i}" * (i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(texts, "text string, toxic int")
    score = toxicity.train(table.limit(200))
    assert table.where((score >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_toxicity_knows_many_insults(spark):
    # 150 made-up insults without a common beginning, each in five texts to learn from.
    insults = [hashlib.sha1(str(i).encode()).hexdigest()[:9] for i in range(150)]
    texts = [(f"{_prose(i, 15)} {'' if i % 5 else insults[i // 5 % 150]}", int(i % 5 == 0), 0) for i in range(3750)]
    texts += [(f"{_prose(5000 + i, 15)} {insult}", 1, 99) for i, insult in enumerate(insults)]
    table = spark.createDataFrame(texts, "text string, toxic int, part int")
    score = toxicity.train(table.where("part < 99"))
    # A word that is rare in toxic texts by chance may outweigh one of them.
    assert table.where("part = 99").where(score < 0.5).count() <= 3


def test_toxicity_weighs_a_harmless_name_beside_an_insult(spark):
    # Made up: a third of the texts are toxic with the name and without it.
    kinds = [("clown neighbours", 1), ("clown", 0), ("neighbours", 0), ("grumpf", 1), ("neighbours", 0), ("", 0)]
    texts = [(f"{_prose(i, 15)} {kinds[i % 6][0]}", kinds[i % 6][1], i) for i in range(1500)]
    table = spark.createDataFrame(texts, "text string, toxic int, i int")
    score = toxicity.train(table.where("i < 1200"))
    assert table.where((F.col("i") >= 1200) & ((score >= 0.5) != (F.col("toxic") == 1))).count() == 0


def test_archives_are_read_back_whatever_the_ranges(spark):
    # The second payload holds the mark of a gzip member and a record's first line.
    pages = [(3, "http://a", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://b\r\nX: y", "\x1f\x8b\x08 WARC/1.1\r\n\r\n"), (4, "u", None), (5, "u", ""), (6, "é", _prose(1, 20_000))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = Scratch(spark, "t").folder + "/archive"
    warc.write(table, folder)
    expected = set()
    for page, _, html in pages:
        body = (html or "").encode()
        first = min(p for p, _, other in pages if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.add((page, len(body), digest, *(("response", None) if first == page else ("revisit", first))))
    for range_bytes in (7, 1000, warc.RANGE_BYTES):
        found = warc.read(spark, folder, range_bytes).collect()
        assert len(found) == len(pages) and {tuple(r) for r in found} == expected
    warc.write(table.limit(0), folder + "-none")
    assert warc.read(spark, folder + "-none").count() == 0


def test_suffixes_are_sorted_to_the_depth():
    draw = np.random.default_rng(1)
    for size, kinds in [(1, 1), (2, 2), (60, 2), (3000, 2), (3000, 1), (4000, 30)]:
        text = draw.integers(1, 1 + kinds, size).astype(np.uint8)
        order = suffixes.suffix_array(text, 50).tolist()
        heads = [text[i : i + 50].tobytes() for i in order]
        assert sorted(order) == list(range(size)) and heads == sorted(heads)


def test_repeated_text_goes_byte_by_byte(spark, nothing):
    shared = _prose(70, 30)
    texts = [(1, _prose(71, 20) + shared), (2, shared + _prose(72, 20)), (3, "é" * 80), (4, "xé" + "é" * 79), (5, None), (6, ""), (7, "z" * 49), (8, "z" * 49), (9, "z" * 500), (10, "z" * 700), (11, shared + shared)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    seen, expected = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        own, gone = [data[i : i + 50] for i in range(len(data) - 49)], bytearray(len(data))
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = b"1" * 50
        seen.update(own)
        kept = bytes(x for x, out in zip(data, gone, strict=True) if not out)
        expected[doc_id] = (len(data), len(data) - len(kept), len(re.findall(rb"1+", bytes(gone))), kept)
    found = repeated_text.without_repeats(rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_text.without_repeats(nothing).count() == 0


def test_a_part_is_let_go_once_its_texts_are_taken():
    part = repeated_text._Part(pa.table({"doc_id": [1, 2], "text": [_prose(73, 40), _prose(74, 40)]}))
    texts, least, which = part.texts(np.arange(len(part.start)))
    assert len(which) == len(part.start) and len(texts) == len(least)
    data = weakref.ref(part.data)
    del part
    gc.collect()
    assert data() is None


def test_secrets_are_told_from_checksums_by_their_neighbours(spark, documents):
    # Made-up values; none is a real credential.
    value = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]
    findings = [(v, "token = " if i % 2 else "commit ", i % 2) for i, v in enumerate(value[:200])]
    model = secrets.train(spark.createDataFrame(findings + [(None, None, 1), ("x", "", None)], "candidate string, before string, label int"))
    texts = [(i, f"see {'token = ' if i % 2 else 'commit '}{v} there") for i, v in enumerate(value[200:])] + [(900, None), (901, "")]
    found = secrets.find(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 100, 2))
    assert secrets.find(documents.select("doc_id", "text"), model).count() == 0
    # The same value is judged at each of its places and reported once, for the worst.
    twice = [(1, f"commit {value[250]} {'and so on ' * 9} token = {value[250]} {'and so on ' * 9} commit {value[250]}")]
    (row,) = secrets.find(spark.createDataFrame(twice, "doc_id long, text string"), model).collect()
    assert (row.doc_id, row.candidate) == (1, value[250]) and row.before.endswith("token = ") and row.after.startswith(" and so on")


def test_any_value_after_a_secret_name_is_judged(spark):
    # Made-up values; none is a real credential.
    texts = {
        "password: Tr0ub4dor&3xyz": "Tr0ub4dor&3xyz",
        "key=1 db_password=hunter2, then": "hunter2",
        "api_key=9f8e7d6c5b4a39281706": "9f8e7d6c5b4a39281706",
        '{"secret": "correct horse!"}': "correct horse!",
        "see build=9f8e7d6c5b4a39281706== there": "9f8e7d6c5b4a39281706==",
    }
    found = secrets.candidates(spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text as whole", "text")).collect()
    assert {r.whole: r.candidate for r in found} == texts and len(found) == len(texts)
    assert all(r.before + r.candidate + r.after == r.whole for r in found)
