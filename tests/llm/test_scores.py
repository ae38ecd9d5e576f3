"""Leaks, toxicity, personal data and language-model scores on made-up texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from statusfold.llm import decontamination, private_data, suffix_tree, toxicity

ITEM = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree"


def test_leaks_are_found_in_any_order(spark):
    words = ITEM.split()
    moved = " ".join(words[9:] + ["and"] + words[:9])
    docs = spark.createDataFrame(
        [(1, f"before {ITEM.upper()}!! after"), (2, moved), (3, " ".join(words[:5])), (4, None), (5, ""), (6, "nothing here at all")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["covered"] for row in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7): len(words), (2, 7): len(words)}
    assert sorted(row["doc_id"] for row in decontamination.drop_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_tiles_do_not_overlap():
    # Two passages of the item meet the same document words; only the longer counts in full.
    assert decontamination.tile([(0, 0, 8), (4, 20, 9)]) == 9
    assert decontamination.tile([(0, 0, 8), (3, 20, 5)]) == 8
    assert decontamination.tile([(0, 0, 4)]) == 0


def test_toxicity_learns_words_and_restores_spelling(spark):
    # Invented insult; the other words are filler.
    filler = "stone river cloud meadow window garden paper candle".split()
    rows = [(f"{filler[i % 8]} {filler[(i * 3 + 1) % 8]} number{i} " + ("you blockhead" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(80)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = pa.array(["a blockhead", "a bl0ckhe4d", "b l o c k h e a d", "blooockhead!!", "stone river", "", None])
    assert [score >= 0.7 for score in model.scores(texts)] == [True] * 4 + [False] * 3


def test_base_spans_match_the_plain_patterns():
    # Invented identifiers.
    text = (
        "x.y@a-b.example.com@c.d 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111, +1 (212) 555-0100 a@b @c.d é 7 u@v.w.x"
        " 10.0.0.256, 4111-1111-1111-1112 +12 " + "9" * 5000
    )
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    spans = private_data.base_spans(text)
    plain = [("email", *one.span()) for one in re.finditer(patterns["email"], text)]
    plain += [("ip", *one.span()) for one in re.finditer(patterns["ip"], text) if max(map(int, one[0].split("."))) < 256]
    assert [one for one in spans if one[0] in patterns] == plain
    assert [text[start:end] for kind, start, end in spans if kind in ("card", "phone")] == [
        "4111 1111 1111 1111", "+1 (212) 555-0100",
    ]


def test_contexts_reveal_identifiers_without_a_form(spark):
    # Invented customer numbers in a context that addresses established.
    known = [(i, f"customer contact: user{i}@mail.example.com thanks") for i in range(12)]
    docs = spark.createDataFrame([*known, (50, "customer contact: AB-1234-77 thanks"), (51, "ticket no. ZZ-9876-11"), (52, None)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in private_data.find_private_data(docs).collect()}
    assert found[50]["spans"] == "id:18:28"
    assert found[51]["spans"] == found[52]["spans"] == ""
    assert found[3]["n_email"] == 1


def test_word_scores_match_brute_force_and_the_tree_prefers_its_language(spark):
    rows = [(i, "the old tree and the small bird " * (i % 4)) for i in range(60)] + [(60, None), (61, "xq zv jk wq"), (62, "the bird and the tree")]
    found = {row["doc_id"]: row for row in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    tokens = {doc: [*(text or "").split(), None] for doc, text in rows}
    held = {doc: zlib.crc32(str(doc).encode()) % 5 == 1 for doc in tokens}
    uses = Counter(token for doc in tokens if not held[doc] for token in tokens[doc])
    size = sum(uses.values()) + 0.5 * (len(uses) + 1)
    for doc, own in tokens.items():
        row = found[doc]
        assert math.isclose(row["base_score"], sum(math.log10((uses[token] + 0.5) / size) for token in own), rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["held_out"]) == (len(own), sum(uses[token] > 0 for token in own), held[doc])
    assert found[62]["score"] / 21 > found[61]["score"] / 11


def test_suffix_tree_knows_each_sign_and_the_words_before(spark):
    # Made-up texts: "pine" follows "xa" only, "oak" follows "xb" only, and "#" is common where "@" is unknown.
    rows = [(i, "xa pine xb oak ## " * 3) for i in range(60)]
    asked = ["xa pine xb oak", "xb pine xa oak", "##", "@@"]
    docs = spark.createDataFrame([*rows, *((i, text) for i, text in zip((63, 70, 71, 80), asked, strict=True))], "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in suffix_tree.score_texts(docs).collect()}
    assert found[63] > found[70] + 1
    assert found[71] > found[80] + 1


def test_chances_after_any_context_add_up_to_one(spark):
    texts = pa.record_batch([pa.array(["the old tree and the small bird", "é à ü", "", None, " the  tree "] * 9)], names=["text"])
    counts = pa.Table.from_batches(suffix_tree._count_signs([texts]))
    tree = suffix_tree.grow_tree(spark.createDataFrame(counts))
    assert len(tree.levels) == suffix_tree.DEPTH and all(len(level.contexts) for level in tree.levels)
    for context in set(counts["code"].to_numpy() >> 8) | {0}:
        assert math.isclose((10 ** tree.chances((int(context) << 8) + np.arange(256))).sum(), 1, rel_tol=1e-9)


def test_hidden_spellings_are_restored(spark):
    # Invented insults and filler.
    texts = pa.array(["you idi07", "an i d 1 o t", "an i  d  i  o  t", "idiot!", "", "rows 1 2 3 4 5 6", "a fine idea"])
    rows = [(f"stone river number{i} " + ("you idiot" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(80)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert [score >= 0.7 for score in model.scores(texts)] == [True] * 4 + [False] * 3


def test_learned_identifiers_need_no_digits_and_may_come_in_groups(spark):
    # Invented phone numbers and user names.
    phones = [(i, f"office tel: +44 20 7946 {1000 + i} for all") for i in range(12)]
    names = [(20 + i, f"my login: name{i}@mail.example.com here") for i in range(12)]
    docs = [*phones, *names, (50, "office tel: 020 7946 0958, please"), (51, "my login: jdoe_x now"), (52, "page 12 of 30"), (53, "0" * 5000 + ".1.1.1")]
    found = {row["doc_id"]: row for row in private_data.find_private_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (found[50]["spans"], found[51]["spans"], found[52]["spans"]) == ("id:12:25", "id:10:16", "")
    assert found[53]["n_ip"] == 1


def test_toxicity_learns_from_every_labelled_document(spark):
    # An invented insult in one of 1,200 texts; the rest is filler.
    docs = spark.range(24_000).selectExpr("id AS doc_id", "concat('filler text ', id, if(id % 1200 = 0, ' you blockhead ', ' fine '), hash(id)) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 1200 = 0 AS int) AS toxic")
    usable = [i for i in range(24_000) if zlib.crc32(str(i).encode()) % 3 != 1]
    learned = toxicity.labelled_texts(docs, labels)
    assert learned.count() == len(usable)
    assert toxicity.fit_toxicity(learned).scores(pa.array(["a blockhead", "fine"])).round().tolist() == [1, 0]
