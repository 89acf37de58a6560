"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm import (
    decontamination,
    host_reputation,
    line_cleaning,
    pseudonyms,
    quality_model,
    repeated_lines,
    repeated_passages,
    simhash,
    source_mixing,
    token_files,
)
from depotline.llm.id_coding import BLOCK, decode, encode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("be", "ka", "lo", "mi", "nu", "ra", "so", "ti") for b in ("", "da", "fe", "go", "ju", "pa", "vu")]


def prose(draw, n):
    return " ".join(draw.choices(VOCABULARY, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    draw = Random(3)
    texts = [None, "", " \n\t ", "One.", "no  end\x0b here", prose(draw, 20_000)]
    shared = prose(draw, 40)
    for k in range(40):
        texts.append("\n".join([prose(draw, 60), shared if k % 3 == 0 else prose(draw, 30), prose(draw, 12)]))
    texts += [texts[10]] * 5 + [texts[11].replace(" ka ", " xx ", 1), "go " * 200, "Home | News | About | Contact\n" * 20]
    rows = [(k, text, None if k % 9 == 0 else f"s{k % 4}", "en", k) for k, text in enumerate(texts)]
    # The last column's name clashes with what operators might call their own.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _parts int").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs.collect()}


def words(text):
    return WORD.findall(text or "")


def test_line_cleaning_counts_and_verdicts(docs, texts):
    for row in line_cleaning.judge_documents(docs).select("doc_id", "cleaning.*").collect():
        own, places = words(texts[row["doc_id"]]), {}
        for k in range(len(own) - 2):
            places.setdefault(tuple(own[k : k + 3]), []).append(k)
        repeated = {k + i for some in places.values() if len(some) > 1 for k in some for i in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(own), len(repeated))
        assert row["base_failed"] == (len(own) < 50 or 2 * len(repeated) > len(own))
    kept = {row["doc_id"] for row in line_cleaning.clean_documents(docs).collect()}
    assert set(range(6, 46)) <= kept and not kept & {0, 1, 2, 3, 4, len(texts) - 1, len(texts) - 2}


def test_repeated_passages_match_brute_force(docs, texts):
    first = {}
    got = {row["doc_id"]: row for row in repeated_passages.remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for key in sorted(texts):
        own = words(texts[key])
        gone = set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), key) < key:
                gone |= set(range(k, k + 13))
        assert got[key]["n_removed"] == len(gone)
        assert got[key]["text"] == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeated_windows_are_posted_once():
    ids, owners, hashes = np.array([7, 9]), np.repeat([0, 1], [6, 3]), np.array([8, 8, 5, 8, 4, 8, 8, 8, 5], np.uint64)
    plain = repeated_passages.post(ids, owners, hashes, 2).to_pylist()
    read = lambda row, kind=np.uint64: (row["bucket"], *(np.frombuffer(row[name], k).tolist() for name, k in (("hashes", kind), ("ids", np.int64), ("counts", np.uint32))))
    assert [read(row) for row in plain] == [(0, [4, 8, 8], [7, 9], [2, 1]), (1, [5, 5], [7, 9], [1, 1])]
    marked = (hashes << np.uint64(1)).astype(np.uint32)
    marked[1] += 1
    assert read(repeated_passages.post(ids, owners, hashes, 2, marked).to_pylist()[0], np.uint32)[1] == [8, 17, 16]


def test_repeated_lines_match_brute_force(docs, texts):
    got = {row["doc_id"]: row["text"] for row in repeated_lines.remove_repeated_lines(docs).collect()}
    seen, every = [], set()
    for key in sorted(texts):
        kept = []
        for line in (texts[key] or "").split("\n"):
            own = " ".join(words(line))
            long = len(words(line)) >= repeated_lines.MIN_WORDS
            if not own or own not in every and not (long and any(repeated_lines.one_edit_apart(own, other) for other in seen)):
                kept.append(line)
            every.add(own)
            if long:
                seen.append(own)
        assert got[key] == (None if texts[key] is None else "\n".join(kept))


def test_exact_copies_of_short_lines_go(spark):
    # The lines are made up.
    rows = [(1, "Released under the MIT License.\n\n今日はいい天気です。"), (2, "Released under the  MIT License.\nReleased under the BSD License.\n\n今日はいい天気です。")]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row["text"], row["n_removed"]) for row in got] == [(rows[0][1], 0), ("Released under the BSD License.\n", 2)]


def test_near_copies_of_lines_without_spaces_go(spark):
    # The lines are made up.
    lines = [
        "今日はとてもいい天気なので公園へ行きました。", "今日はとてもいい天気なので公園へ行きます。", "昨日はとてもいい天気なので公園へ行きました。",
        "昨日はとてもいい天気なので、公園へ行きました。", "今日はいい天気です。", "明日はいい天気です。", "วันนี้อากาศดีมากเราไปสวนสาธารณะ", "วันนี้อากาศดีมากเขาไปสวนสาธารณะ",
        "วันนี้อากาศดีมากเราไปสวนสาธารณ", "mixed 版 2 のテスト文章をここに書いておきます ok", "mixed 版 3 のテスト文章をここに書いておきます ok",
    ]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string"))
    gone = {row["doc_id"] for row in got.collect() if row["n_removed"]}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    assert gone == {k for k, line in enumerate(lines) if len(line) >= 16 and any(edits(line, other) <= 1 for other in lines[:k])}
    assert {2, 3, 8, 10} <= gone


@pytest.mark.parametrize("seed", range(20))
def test_words_of_lines_are_cut_as_by_pattern(seed):
    draw = Random(seed)
    texts = ["".join(draw.choices(["a", "é", "b", " ", "\n", "日", "本", "\u3000", "ก", "ሀ", "한", "😀", "\u2028", "ऀ"], k=draw.randrange(30))) for _ in range(9)]
    found = repeated_lines.Words(pa.array([*texts, None]))
    alone = repeated_lines.split_unspaced(found)
    cut = [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends, strict=True)]
    assert [cut[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)] == [repeated_lines.UNIT.findall(text) for text in [*texts, ""]]
    assert alone.tolist() == [word in "日本\u3000ก" for word in cut]


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    def fingerprint(text):
        own = words((text or "").lower())
        shingles = [" ".join(own[k : k + 4]) for k in range(max(len(own) - 3, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {key: fingerprint(text) for key, text in texts.items()}
    groups = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            groups[a] = min(groups[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"]) for row in simhash.near_duplicate_groups(docs).collect()}
    assert got == {key: (prints[key], groups[key]) for key in texts}
    assert {row["doc_id"] for row in simhash.keep_one_of_each_group(docs).collect()} == set(groups.values())


def test_mix_reaches_targets_and_repeats_itself(docs, texts):
    sized = source_mixing.with_sizes(docs)
    plan = source_mixing.plan_mix(sized).collect()
    assert sorted(plan) == sorted(source_mixing.plan_mix(sized).collect())
    taken, target, largest = Counter(), {}, Counter()
    for row in plan:
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        assert 0 <= row["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(words(t)) for t in texts.values()))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_mix_reaches_targets_beside_rows_without_an_id(spark):
    rows = [(None, 7, "a"), *((2**53 + k, 5 + k % 9, "a") for k in range(300)), *((k, 4, None) for k in range(50))]
    plan = source_mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, size long, source string")).collect()
    assert len(plan) == len(rows)
    for source in ("a", None):
        some = [row for row in plan if row["source"] == source]
        assert abs(sum(row["size"] * row["copies"] for row in some) - some[0]["target"]) <= 13


def test_benchmark_items_are_found_despite_edits(spark, texts):
    draw = Random(5)
    items = [(k, prose(draw, n)) for k, n in enumerate((9, 15, 30, 70, 200))] + [(98, None), (99, "Too short.")]
    held = []
    for key, item in items[:5]:
        own = item.split()
        for edits in (0, len(own) // 10):
            changed = list(own)
            for place in draw.sample(range(len(own)), edits):
                changed[place] = "xx"
            held.append((100 + len(held), f"{prose(draw, 50)} {' '.join(changed)} {prose(draw, 50)}", key))
    clean = [(k, t, None) for k, t in texts.items()]
    found = decontamination.find_items(
        # In so many partitions that some batches hold no item.
        spark.createDataFrame(held + clean, "doc_id long, text string, item long").repartition(20), spark.createDataFrame(items, "item_id int, text string")
    )
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(key, item) for key, _, item in held}


@pytest.mark.parametrize("size", [10, 20, 60, 200, 1000])
def test_items_edited_as_far_as_allowed_are_found(size):
    draw = Random(size)
    items = [(k, prose(draw, size)) for k in range(20)]
    held = []
    for _, item in items:
        changed = item.split()
        for place in draw.sample(range(size), size // 5):
            changed[place] = f"x{place}"
        held.append(f"{prose(draw, draw.randrange(30) + 1)} {' '.join(changed)} {prose(draw, 50)}")
    index = decontamination.ItemIndex(items, 0.8, 0.99)

    def search(texts):
        found = decontamination.Words(pa.array(texts))
        return sorted(index.search(found.hashes(lower=True), found.bounds))

    together = search(held)
    assert len({text for text, item, *_ in together if text == item}) >= 19
    # What is found in a text doesn't depend on the texts around it.
    assert together == [(k, *rest) for k, text in enumerate(held) for _, *rest in search([text])]


def test_an_opening_shared_by_many_items_is_settled_once():
    draw = Random(4)
    opening = prose(draw, 12)
    rare = lambda n: " ".join(f"w{draw.randrange(10**9)}" for _ in range(n))
    items = [(k, f"{opening} {rare(20)}") for k in range(3000)]
    texts = [f"{opening} {rare(5)} " * 100, f"{f'{opening} {rare(5)} ' * 100}{items[7][1]} {rare(9)}", items[8][1]]
    found = decontamination.Words(pa.array(texts))
    hits = decontamination.ItemIndex(items, 0.8, 0.99).search(found.hashes(lower=True), found.bounds)
    assert sorted(hits) == [(1, 7, 0, 1732), (2, 8, 0, 32)]


@pytest.mark.parametrize("seed", range(30))
def test_fewest_edits_are_those_of_the_whole_table(seed):
    draw = Random(seed)
    item, passage = ([draw.randrange(1, 5) for _ in range(n)] for n in (draw.randrange(1, 90), draw.randrange(120)))
    # A passage may begin anywhere, so the row of no item words is all zeros.
    column, last = list(range(len(item) + 1)), [len(item)]
    for word in passage:
        fresh = [0]
        for k, own in enumerate(item):
            fresh.append(min(column[k] + (own != word), column[k + 1] + 1, fresh[k] + 1))
        column = fresh
        last.append(column[-1])
    assert decontamination.edits_within(np.array(item), np.array(passage)) == (min(last), last.index(min(last)))


def test_short_items_are_found_word_for_word(spark):
    # Questions and texts are made up.
    items = [(1, "What is the capital of France?"), (2, "what IS the capital of France?"), (3, "Name the largest planet."), (4, "yes"), (5, None), (6, "")]
    texts = [
        "Quiz: What is the capital of France? And what is the capital of France?", "What is the capital of Spain?", "name the largest planet.",
        "yes", "", None, "Name the largest", "planet. Name the largest planet. yes",
    ]
    found = decontamination.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id int, text string")
    )
    assert {tuple(row) for row in found.collect()} == {(0, 1, 0, 7), (0, 2, 0, 7), (2, 3, 0, 4), (7, 3, 0, 5)}
    clean = decontamination.remove_contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {row["doc_id"] for row in clean.collect()} == {1, 3, 4, 5, 6}


@pytest.mark.parametrize("line", ["यह एक वाक्य है।", "هل هذه جملة؟", "یہ ایک جملہ ہے۔", "นี่คือประโยคหนึ่ง", "これは文です。」", "Это предложение."])
def test_sentences_of_many_scripts_are_good_lines(spark, line):
    good = lambda text: spark.range(1).select(line_cleaning.is_good_line(F.lit(text))).first()[0]
    assert good(line) and not good(line.rstrip("।؟۔。」.") + " | Home | News | About")


def test_one_edit_is_found_at_every_place(spark):
    lines = []
    for n in (8, 9, 10, 11):
        for k in range(n):
            own = [f"w{n}x{k}x{i}" for i in range(n)]
            lines += [own, [*own[:k], "new", *own[k + 1 :]], own[:k] + own[k + 1 :], [*own[:k], "more", *own[k:]]]
    rows = [(k, " ".join(line)) for k, line in enumerate(lines)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 0")
    # Without a word, lines of eight words are too short to go.
    assert {row["doc_id"] for row in got.collect()} == {k for k, line in enumerate(lines) if k % 4 == 0 or len(line) < 8}


def test_little_is_moved_to_find_near_copies_of_lines(spark):
    docs = spark.range(-5000, 5000).withColumn("text", F.lit("a"))
    wanted = {row["id"] for row in repeated_lines.likely_among(docs, docs.where("id % 100 = 0")).collect()}
    assert set(range(-5000, 5000, 100)) <= wanted and len(wanted) < 200
    # Two lines share their first half: only the words after it can differ.
    lines = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "a b c d e k l m n o")], "id long, text string")
    found = repeated_lines.list_lines(lines).select(F.struct("id", "line").alias("at"), "halves")
    some = repeated_lines.list_variants(lines.join(repeated_lines.lines_sharing_halves(found), "id"))
    assert sorted(row["without"] for row in some.where("at.id = 1").collect()) == [-1, 4, 5, 6, 7, 8, 9]


def test_very_many_repeated_lines_of_one_text(spark):
    row = (1, "\n".join(["The same line."] * 60_000 + ["Another line.", ""]))
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame([row], "doc_id long, text string")).first()
    assert (got["text"], got["n_removed"]) == ("The same line.\nAnother line.\n", 59_999)


def test_ids_survive_coding_and_files(spark, docs, texts, tmp_path):
    for n, top in ((0, 1), (1, 5), (BLOCK + 3, 50_000), (3 * BLOCK, 1 << 24)):
        ids = np.random.default_rng(n).integers(0, top, n)
        assert (decode(encode(ids), n) == ids).all()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    got = {row["doc_id"]: row for row in token_files.store_tokens(docs, file).collect()}
    token_files.write_token_files(docs, f"{tmp_path}/tokens", file)
    read = {row["doc_id"]: row["ids"] for row in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    for key in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[key]["start"], got[key]["n_tokens"], got[key]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert read[key] == ids.tolist()
        start += len(ids)


def test_words_are_encoded_as_in_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as opened:
        encoder = token_files.WordEncoder(opened.read())
    odd = [None, "", "  ", " \n", "a", "a ", "a  b\n\n", "x\u00a0 y", "\n", "\u00e9\u3000 z  ", "don't 12345  \t go", "a\n"]
    ids, sizes = encoder.encode(pa.array(odd))
    for text, some in zip(odd, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert some.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_marks_after_words_are_encoded_apart():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as opened:
        encoder = token_files.WordEncoder(opened.read())
    encoder.encode(pa.array(["The zorble, a zorble. One zorble! zorble ###"]))  # made-up words
    assert [word for word in encoder.known if b"zorble" in word] == [b" zorble"]
    some = np.random.default_rng(3)
    parts = [
        *" \n\t'.,;-_|<>\"#0", "  ", "ab", "The", "caf\u00e9", "\u00d7", "\u00f7x", "\u0101\u024f", "\u0250", "\u4e2d", "\u0410", "\u2026",
        "'s", "'ll", "12", "<|endoftext|>", " with", " words", " \u00dcber", " \u00e9t\u00e9",
    ]
    texts = ["".join(some.choice(parts, n)) for n in some.integers(0, 40, 3000)]
    ids, sizes = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ours, theirs in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), whole, strict=True):
        assert ours.tolist() == [*theirs.ids, 2], text


def test_pseudonyms_keep_form_and_links(spark):
    # All personal data here is invented.
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (293) 555-9830, ann.09@mail.example.com, 10.0.0.255, 2024-02-29."
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, ""), (5, "2023-02-30 " + "a" * 100_000)], "id int, text string")
    got = {row["id"]: row for row in pseudonyms.replace_personal_data(rows, "key").collect()}
    assert got[1]["text"] == got[2]["text"] and got[1]["n_replaced"] == 5 and got[3]["text"] is None
    assert re.sub(r"[a-z0-9]", "x", got[1]["text"].split(", 1")[0][:90]) == re.sub(r"[a-z0-9]", "x", text[:90])
    assert "4111 1111 1111 1112" in got[1]["text"] and "4111 1111 1111 1111" not in got[1]["text"]
    assert got[5]["n_replaced"] == 0
    long = spark.createDataFrame([(1, "ann@" + "a." * 200_000 + "com")], "id int, text string")
    assert pseudonyms.replace_personal_data(long, "key").first()["n_replaced"] == 1
    assert len(pseudonyms.own_key(spark)) == 64 and pseudonyms.own_key(spark) == pseudonyms.own_key(spark)
    days = spark.range(36525).select(F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("day"))
    assert days.select(pseudonyms.date_pseudonym(F.col("day"), "key")).distinct().count() == 36525


def test_personal_data_is_found_as_by_each_pattern_alone(spark):
    # All personal data here is invented.
    values = ["ann.09@mail.example.com", "10.0.0.255", "+1 (293) 555-9830", "2024-02-29", "deadbeef" * 4, "0123456789" * 4, "4111 1111 1111 1111"]
    around = ["{}", "x{}", "_{}", "-{}.", "é{}é", "{}7", "+{}", "@ {}", "({}), a@b.example"]
    texts = [None, "", "@", *(form.format(value) for form in around for value in values), "; ".join(values), "".join(values)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    plain = "|".join((pseudonyms.EMAIL, pseudonyms.ADDRESS, pseudonyms.PHONE, pseudonyms.DATE, pseudonyms.TOKEN, pseudonyms.CARD))
    found = rows.select("text", pseudonyms.personal_data(F.col("text")), F.regexp_extract_all("text", F.lit(plain), F.lit(0))).collect()
    assert all(ours == alone for _, ours, alone in found) and found[0][1] is None
    assert [row[1] for row in found if row[0] == "; ".join(values)] == [values]


def test_bad_hosts_are_blocked_and_rules_win(spark):
    urls = [f"http://bad.example.com/{k}" for k in range(60)] + [f"http://Good.example.com/{k}?q" for k in range(60)]
    urls += ["https://x.example.net/en/a#b", "https://x.example.net/de/", None, "nothing", "http://once.example.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    outcomes = pages.where("page_id < 120 or page_id = 124").select("page_id", ((F.col("page_id") < 60) | (F.col("page_id") == 124)).alias("bad"))
    got = [tuple(row)[1:] for row in host_reputation.judge_urls(pages, outcomes).orderBy("page_id").collect()]
    assert {row[3] for row in got[:60]} == {"block"} and {row[3] for row in got[60:120]} == {"allow"}
    assert got[60][:2] == ("good.example.com", "/0")
    assert got[120][2:] == ("example.net/en/", "allow") and got[121][2:] == ("net/", "block")
    assert got[122][:2] == got[123][:2] == ("", "") and got[124][3] == "allow"


def test_classifier_on_held_out_documents(spark):
    draw = Random(7)
    rows = []
    for k in range(600):
        bad = k % 4 == 0
        text = prose(draw, 80) + (" vile rubbish" if bad else "")
        rows.append((k, text, f"s{k % 3}", "en", not bad))
    rows += [(900, None, None, None, None), (901, "", "s1", "en", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    model = quality_model.train(made, made.where("doc_id < 300").select("doc_id", "good"))
    scored = quality_model.score_documents(made, model).join(made.select("doc_id", "good"), "doc_id")
    assert scored.count() == len(rows)
    assert scored.where("doc_id between 300 and 599 and kept = good").count() >= 290
    none = quality_model.train(made, made.select("doc_id", "good").limit(0))
    assert quality_model.score_documents(made, none).select(F.round("score", 6)).distinct().count() == 1


def test_classifier_learns_from_all_unlabelled_documents(spark):
    # Good and bad documents come from different sources. "mould" is in bad ones only, none of them labelled.
    draw, rows = Random(8), []
    for k in range(8000):
        bad = k % 2 == 0
        text = prose(draw, 12) + (" vile" if bad and k < 400 else "") + (" mould" if bad and k >= 400 and k % 40 == 0 else "")
        rows.append((k, text, f"s{int(bad)}", "en", not bad))
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    taught = []

    def count(*args):
        taught.append(counted(*args))
        return taught[-1]

    counted, patch = quality_model.count_sure_labels, pytest.MonkeyPatch()
    with patch.context() as changed:
        changed.setattr(quality_model, "count_sure_labels", count)
        model = quality_model.train(made, made.where("doc_id < 400").select("doc_id", "good"))
    # The metadata tell all 7600 others apart, so the text view learns from every one of them.
    assert [lesson[0, :, -1].tolist() for lesson in taught] == [[3800, 3800]] * (quality_model.ROUNDS - 1)
    mould, plain = (quality_model.text_features(pa.array([text])).scores(model.text)[0] for text in ("ka mould", "ka lo"))
    assert mould < plain


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    for run in (
        line_cleaning.clean_documents, simhash.keep_one_of_each_group, source_mixing.mix_documents,
        repeated_lines.remove_repeated_lines, repeated_passages.remove_repeated_passages, token_files.store_tokens,
    ):
        assert run(empty).count() == 0
