"""Nearest-word spelling correction against brute force."""

import os
import random
import uuid

import pytest

from feedscore.operators import spelling


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_nearest(word: str, dictionary: list[str]) -> tuple[str, int]:
    return min(((levenshtein(word, d), d) for d in dictionary))[::-1]


def test_nearest_words_is_exact_with_alphabetical_ties(spark):
    rng = random.Random(11)
    dictionary = sorted({"".join(rng.choice("abcde") for _ in range(rng.randint(1, 8)))
                         for _ in range(300)} | {"Good", "good ", "day's"})
    unknown = sorted({"".join(rng.choice("abcdef") for _ in range(rng.randint(1, 12)))
                      for _ in range(200)} - set(dictionary))
    unknown += ["zzzzzzzzzzzzzzzzzzzz", "good"]
    d = spark.createDataFrame([(w,) for w in dictionary], "word string")
    u = spark.createDataFrame([(w,) for w in unknown + unknown[:5]], "word string")
    got = {r["word"]: (r["correction"], r["distance"]) for r in spelling.nearest_words(u, d).collect()}
    assert set(got) == set(unknown)
    for w in unknown:
        assert got[w] == brute_nearest(w, dictionary), w


def test_words_far_from_a_small_dictionary(spark):
    dictionary = ["apple", "apply", "ample", "maple", "angle", "ankle", "table", "cable",
                  "fable", "gable", "sable", "stable", "staple", "simple", "dimple", "pimple"]
    unknown = ["appel", "tabel", "simpel", "zzz", "stabl", "ampl", "xyzzy", "gabel", "", "q", "x" * 40]
    d = spark.createDataFrame([(w,) for w in dictionary], "word string")
    u = spark.createDataFrame([(w,) for w in unknown], "word string")
    got = {r["word"]: (r["correction"], r["distance"]) for r in spelling.nearest_words(u, d).collect()}
    assert got == {w: brute_nearest(w, dictionary) for w in unknown}
    assert spelling.nearest_words(u, d.where("false")).count() == 0


def test_only_new_words_are_searched_and_each_dictionary_has_its_own_memory(spark, scratch, monkeypatch):
    memory, searched, search = os.path.join(scratch, uuid.uuid4().hex), [], spelling.nearest_words
    monkeypatch.setattr(spelling, "nearest_words", lambda u, d: searched.append(sorted(r.word for r in u.collect())) or search(u, d))
    words = lambda *names: spark.createDataFrame([(n,) for n in names], "word string")
    def corrected(unknown, dictionary):
        return {r.word: r.correction for r in spelling.remembered_corrections(unknown, dictionary, memory).collect()}
    assert corrected(words("god", "dya"), words("good", "day")) == {"god": "good", "dya": "day"}
    assert corrected(words("god", "gud"), words("day", "good")) == {"god": "good", "gud": "good"}
    assert corrected(words("gud"), words("day", "good")) == {"gud": "good"}
    assert corrected(words("god"), words("gods")) == {"god": "gods"}
    assert searched == [["dya", "god"], ["gud"], ["god"]]


def test_correct_token_lists_keeps_order_and_count(spark):
    d = spark.createDataFrame([(w,) for w in ["good", "day", "bad"]], "word string")
    rows = spark.createDataFrame(
        [(1, ["god", "day", "god"]), (2, []), (3, ["bad", "dya"])], "id int, words array<string>"
    )
    got = {r["id"]: r["tokens"] for r in spelling.correct_token_lists(rows, ["id"], "words", d).collect()}
    assert got == {1: ["good", "day", "good"], 2: [], 3: ["bad", "day"]}


def test_empty_dictionary_is_an_error(spark):
    from feedscore.sources.dictionary import EmptyDictionaryError, checked_dictionary

    lines = spark.createDataFrame([(1, ""), (2, "")], "line_no bigint, word string")
    with pytest.raises(EmptyDictionaryError):
        checked_dictionary(lines)


def test_no_word_is_lost_when_the_search_runs_in_many_tasks(spark):
    names = ["apple", "banana", "cherry"]
    words = [f"{a}{b}xx" for a in "abcdefg" for b in "nopqrst"] + ["aple", "bananas"]
    found = spelling.nearest_words(spark.createDataFrame([(w,) for w in words], "word string"),
                                   spark.createDataFrame([(n,) for n in names], "word string")).collect()
    assert {r.word: (r.correction, r.distance) for r in found} == {w: brute_nearest(w, names) for w in words}


def test_far_words_meet_each_dictionary_word_once(spark, monkeypatch):
    words = spark.createDataFrame([("qqqqqqqqqqqq",), ("abcdefghijklmnop",), ("zz",)], "word string")
    names = spark.createDataFrame([("aaaaaaaaaaaa",), ("abcd",), ("mnopqrst",), ("b",)], "word string")
    monkeypatch.setattr(spelling, "_sharing_pieces", None)
    got = {(r.word, r.correction, r.distance) for r in spelling.words_within(words, names, 12, 12).collect()}
    assert got == {("qqqqqqqqqqqq", "mnopqrst", 11), ("abcdefghijklmnop", "abcd", 12), ("zz", "b", 2)}


def test_many_unknown_words_are_found_by_few_comparisons(spark):
    rng = random.Random(5)
    names = sorted({"".join(rng.choice(["mer", "kel", "to", "qua", "fi"]) for _ in range(5)) for _ in range(900)})
    words = sorted({name[:at] + "x" + name[at + 1:] for name in names for at in (2, 6)})
    frames = [spark.createDataFrame([(w,) for w in found], "word string") for found in (words, names)]
    # All names share most of their syllables, but few are equal to a word once a letter is left out.
    assert spelling._sharing_pieces(*frames, 1).count() < 3 * len(words)
    got = {r.word: r.correction for r in spelling.words_within(*frames, 1, 15).collect()}
    assert set(got) == set(words) and all(levenshtein(w, name) == 1 for w, name in got.items())


def test_long_words_and_words_of_other_scripts_find_their_nearest(spark):
    names = ["ab" * 25, "ab" * 24 + "cd", "groß", "größe", "дом", "дым", "aa"]
    words = ["ab" * 24 + "ad", "ab" * 24, "b" + "ab" * 20, "grosse", "дам", "aaaaaaaa", "𝒳дом", ""]
    found = spelling.nearest_words(*(spark.createDataFrame([(w,) for w in x], "word string") for x in (words, names)))
    assert {r.word: (r.correction, r.distance) for r in found.collect()} == {w: brute_nearest(w, names) for w in words}
