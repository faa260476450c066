"""Corpus operators on texts, against plain Python over small made-up rows."""

import os
import random
import re
from collections import Counter

import pytest

from jobmediator.llm import jaccard_join
from jobmediator.llm.decontaminate import contamination
from jobmediator.llm.jaccard_join import near_duplicates
from jobmediator.llm.quality_rules import judge_quality, text_statistics
from jobmediator.llm.substring_dedup import remove_repeats
from jobmediator.llm.token_counts import TokenCounter, load_pieces

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_texts(seed: int = 3) -> list[str | None]:
    """Texts with copies, near copies, shared passages, repeated words and odd rows."""
    r = random.Random(seed)
    word = lambda: r.choice(["Ab", "cd", "é", "Été", "x9", "of", "the", "10%", "a.b", "ÉT"]) + str(r.randrange(40))
    passages = [[word() for _ in range(n)] for n in (36, 50, 70, 13, 12)]
    texts = []
    for _ in range(30):
        words = [word() for _ in range(r.randrange(1, 260))]
        if r.random() < 0.5:
            words[len(words) // 2 : len(words) // 2] = r.choice(passages)
        texts.append(" ".join(words))
        for _ in range(r.randrange(4)):  # near copies
            changed = list(words)
            for _ in range(r.randrange(4)):
                changed[r.randrange(len(changed))] = word()
            texts.append(r.choice([" ", "\n", "\t "]).join(changed))
    return texts + [texts[0], texts[0], None, None, "", " \n", "one", "ONE", "two words", "same " * 300, "a b c " * 60]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "kept") for i, t in enumerate(random_texts())]
    return spark.createDataFrame([*rows, (None, rows[1][1], "x")], "doc_id bigint, text string, n_words string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect() if r["doc_id"] is not None}


def test_repeated_windows_are_removed(documents):
    width = 35
    texts = {(r["doc_id"]): WORD.findall(r["text"] or "") for r in documents.collect()}
    count = Counter(tuple(w[i : i + width]) for w in texts.values() for i in range(len(w) - width + 1))
    expected = {}
    for i, words in texts.items():
        gone = {
            j for k in range(len(words) - width + 1) if count[tuple(words[k : k + width])] > 1 for j in range(k, k + width)
        }
        expected[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    expected.pop(None)
    assert by_id(remove_repeats(documents), "n_words", "n_removed", "kept_text") == expected


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_of_similar_documents(documents, n, percent):
    sets = {}
    for row in documents.where("doc_id IS NOT NULL").collect():
        words = WORD.findall((row["text"] or "").translate(LOWER))
        sets[row["doc_id"]] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # smallest ids travel along links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    expected = {i: (len(s), component[i]) for i, s in sets.items()}
    assert by_id(near_duplicates(documents, n, percent), "n_shingles", "component_id") == expected


def test_large_families_are_compared_by_their_differences(documents, monkeypatch):
    group = lambda: by_id(near_duplicates(documents, 3, 70), "n_shingles", "component_id")
    whole = group()
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    assert group() == whole


def test_contamination(spark, documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect() if r["doc_id"] is not None}
    # One item is part of a text, one a short run of words, one is repeated, others are odd.
    part = " ".join(WORD.findall(texts[0])[5:40]).upper().replace("É", "é")
    items = [(7, part), (7, part), (10, "two, words!"), (11, None), (12, " - "), (None, "one"), (13, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    expected = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, w in ((k, words(t)) for k, t in items):
            size = min(13, len(w))
            runs = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            at = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in runs]
            hit |= {k + j for k in at for j in range(size)}
            found |= {str(item)} if at and item is not None else set()
        expected[i] = len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)
    found = contamination(documents, benchmark)
    assert by_id(found, "n_words", "n_hit", "items", "contaminated") == expected
    nothing = contamination(documents, benchmark.limit(0))
    assert nothing.where("contaminated OR n_hit > 0").count() == 0


def test_text_statistics(documents):
    expected = {}
    for row in documents.where("doc_id IS NOT NULL").collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        symbols = len(re.findall("[#*$%&|<>]", text))
        expected[row["doc_id"]] = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert by_id(text_statistics(documents), *names) == expected


def test_learned_rules_hold_on_other_documents(spark):
    r = random.Random(5)
    # Made-up corpus: bad texts carry symbols, good ones do not.
    text = lambda bad: " ".join(r.choice(["word", "other", "text"]) + str(r.randrange(999)) + "#" * (bad and r.random() < 0.7) for _ in range(40))
    rows = [(i, text(i % 3 == 0), i % 3 != 0) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    labels = documents.where("doc_id < 600").selectExpr("doc_id", "int(good) AS quality")
    held_out = judge_quality(documents, labels).where("doc_id >= 600")
    assert held_out.where("kept = good").count() >= 0.97 * held_out.count()
    unlabelled = judge_quality(documents, labels.limit(0))
    assert unlabelled.where("kept").count() == 900


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_token_counts_equal_the_tokenizer():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(1)
    alphabet = ["a", "e", "th", "in", " ", "  ", "▁", "\n", "\t", ".", ",", "</s>", "<0x0A>", "é", "日本", "🙂", "0", "12", "(", ");", "ing", "\x00"]
    texts = ["".join(r.choice(alphabet) for _ in range(r.randrange(60))) for _ in range(3000)]
    texts += [None, "", " ", "x" * 500, "the " * 2000, *[t or "" for t in random_texts()]]
    expected = [len(model.encode(t or "")) for t in texts]
    assert TokenCounter(load_pieces(path)).counts(texts).tolist() == expected
