"""Line deduplication, mixing, quality, toxicity and secrets on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import line_dedup, mixing, quality, secrets, toxicity

RNG = random.Random(4)
LEXICON = [f"word{chr(97 + i % 26)}{i}" for i in range(400)]


def made_up_line(words: int) -> str:
    return " ".join(RNG.choices(LEXICON, k=words))


def test_passages_are_cut_from_later_documents(spark):
    passage, footer = [made_up_line(30), made_up_line(30)], made_up_line(9)
    first = "\n".join([made_up_line(40), *passage, footer])
    second = "\n".join([made_up_line(20), *passage, "", footer])
    rows = [(2, second), (1, first), (7, first), (7, first), (None, first), (8, None), (9, ""), (10, footer), (11, made_up_line(60))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, cut string")
    found = line_dedup.cut_repeated_passages(docs).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.cut == "kept" for r in found)
    assert texts[1] == first and texts[11] == rows[-1][1] and texts[10] == footer and texts[8] is None
    assert texts[2] == "\n".join([second.split("\n")[0], "", footer])
    assert texts[7] == texts[None] == ""
    assert line_dedup.cut_repeated_passages(docs.limit(0)).collect() == []


def test_passages_of_common_lines_are_found(spark):
    a, b, c, d = (made_up_line(30) for _ in range(4))
    texts = [[a, "x"], ["y", b], [a, b, c, d], ["new", c, d, "z", a, b, a, b], [b, a]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.cut_repeated_passages(docs).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: texts[2], 3: ["new", "z"], 4: [""]}


def test_passages_are_cut_though_a_line_stands_elsewhere_too(spark):
    a, b, c, x = (made_up_line(20) for _ in range(4))
    docs = spark.createDataFrame([(1, "\n".join([a, x, a, b, c])), (2, "\n".join([a, b, c]))], "doc_id long, text string")
    assert {r.doc_id: r.cut_words for r in line_dedup.cut_repeated_passages(docs).collect()} == {1: 0, 2: 60}


def test_no_shared_passage_of_repeated_lines_is_left(spark):
    rng = random.Random(8)
    pool = ["", *[made_up_line(n) for n in (5, 10, 15, 20, 30, 60)]]
    texts = [rng.choices(pool, k=rng.randrange(1, 12)) for _ in range(80)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.cut_repeated_passages(docs).collect()}
    runs: set[tuple[str, ...]] = set()  # of 50 or more words, in the texts so far
    partly = 0
    for i, text in enumerate(texts):
        own = {(at, end) for at in range(len(text)) for end in range(at + 1, len(text) + 1) if len(" ".join(text[at:end]).split()) >= 50}
        gone = {k for at, end in own if tuple(text[at:end]) in runs for k in range(at, end)}
        assert [x for x in found[i] if x] == [x for k, x in enumerate(text) if x and k not in gone]
        partly += 0 < len(gone) < len(text)
        runs |= {tuple(text[at:end]) for at, end in own}
    assert partly > 10


def test_no_shared_passage_is_left(spark):
    pool = [made_up_line(n) for n in (10, 15, 20, 30, 60) for _ in range(8)]
    texts = [RNG.sample(pool, k=RNG.randrange(1, 25)) for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.cut_repeated_passages(docs).collect()}
    wanted = 0
    for i, text in enumerate(texts):
        earlier = ["\n".join(["", *t, ""]) for t in texts[:i]]
        must, may = set(), set()  # lines of the shortest runs with 50 words that an earlier text has, and of all
        for at in range(len(text)):
            enough = [e for e in range(at + 1, len(text) + 1) if len(" ".join(text[at:e]).split()) >= 50]
            for end in enough:
                if any("\n".join(["", *text[at:end], ""]) in t for t in earlier):
                    may.update(text[at:end])
                    must.update(text[at:end] if end == enough[0] else [])
        assert must <= set(text) - set(found[i]) <= may
        wanted += len(must)
    assert wanted > 100


def test_patience_pairs_rise_and_match():
    for _ in range(200):
        a, b = ([RNG.randrange(12) for _ in range(RNG.randrange(15))] for _ in range(2))
        pairs = line_dedup.patience_pairs(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
    assert len(line_dedup.patience_pairs([1, 2, 3, 4], [9, 1, 2, 8, 4])) == 3


def test_rates_meet_targets(spark):
    rows = [(i, " ".join(f"{'ab'[i % 4 == 0]}{RNG.randrange(50)}" for _ in range(30)), "ab"[i % 4 == 0]) for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None), (5, "", None)], "doc_id long, text string, kind string")
    domains = mixing.fit_domains(docs, "kind")
    found = mixing.sampling_rates(docs, domains, {"a": 0.5, "b": 0.5}).collect()
    total = {k: sum(r.rate * r.n_words * r.shares[k] for r in found) for k in "ab"}
    assert len(found) == 202 and min(r.rate for r in found) >= 0
    assert total["a"] == pytest.approx(3000, rel=0.01) and total["b"] == pytest.approx(3000, rel=0.01)
    again = mixing.resample(docs, domains, {"a": 0.5, "b": 0.5})
    assert again.columns == docs.columns and again.where("kind = 'b'").count() == pytest.approx(100, abs=15)
    assert mixing.sampling_rates(docs.limit(0), mixing.fit_domains(docs.limit(0), "kind")).collect() == []


def test_targets_out_of_reach_are_reported(spark):
    docs = spark.createDataFrame([(i, "the same words everywhere", "ab"[i % 2]) for i in range(40)], "doc_id long, text string, kind string")
    with pytest.warns(UserWarning, match="from the targets"):
        found = mixing.sampling_rates(docs, mixing.fit_domains(docs, "kind"), {"a": 0.9, "b": 0.1}).collect()
    assert len(found) == 40 and all(r.rate == pytest.approx(1, abs=0.01) for r in found)


def plain_counts(text: str | None) -> tuple[int, ...]:
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, lines = word.findall(text or ""), [x for x in (text or "").split("\n") if word.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    good = [made_up_line(60) for _ in range(60)]
    bad = [" ".join(f"{w}{RNG.choice('*$%')}##" for w in made_up_line(60).split()) for _ in range(12)]
    odd = [None, "", " \n \t", "é 你好\x1c x", "a b c d e f g h " * 5, "same\nsame\n\n\nsame", made_up_line(9) + "\n" + made_up_line(7)]
    texts = good + bad + odd + good[:1]
    rows = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r for r in rows}
    assert [tuple(found[i])[1:6] for i in range(len(texts))] == [plain_counts(t) for t in texts]
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in range(60, 79))
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_toxicity_on_held_out_texts(spark):
    # "gronk" and "blarg" stand for insults; made up for the test.
    rows = []
    for i in range(600):
        words = made_up_line(40).split()
        if i % 4 == 0:
            words[RNG.randrange(40)] = RNG.choice(["gronk", "Blarg!"])
        rows.append((i, " ".join(words), int(i % 2 == 0), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(None, None, None, None), (1, "", 0, None)], "doc_id long, text string, rude int, toxic int")
    chain = toxicity.fit_chain(docs, docs.where("doc_id < 400"), ["rude", "toxic"])
    found = toxicity.predict_categories(docs.where("doc_id >= 400 OR text IS NULL"), chain, ["rude", "toxic"]).collect()
    right = [(r.p_toxic >= 0.5) == (r.doc_id is not None and r.doc_id % 4 == 0) for r in found]
    assert len(found) == 201 and sum(right) >= 190
    assert len(toxicity.fit_chain(docs.limit(0), docs, ["rude", "toxic"])) == 2


def test_labelled_sample_stays_small_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 100)
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i}", i % 2) for i in range(3000)] + [(5, "text 5", 1)] * 1000
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.labelled_texts(docs, docs, ["toxic"]).collect()
    assert 60 < len(found) < 140 and len({r.doc_id for r in found}) == len(found)
    assert all(r.toxic == r.doc_id % 2 for r in found)


def test_secrets(spark):
    # All credentials below are random characters made up for the test.
    def random_key(characters: str, n: int) -> str:
        return "7" + "".join(RNG.choices(characters, k=n))

    rows = [(i, f'{made_up_line(8)} token = "{random_key("0123456789abcdef", 39)}" {made_up_line(5)} {RNG.randrange(10**15, 10**16)}') for i in range(80)]
    hidden = f'é settings: bearer = "{random_key("0123456789ABCDEFabcdef", 39)}" end'
    odd = [(100, None), (101, ""), (102, "secret=token:abcdef API-key: x"), (103, "AKIA" + "A1" * 9), (None, hidden), (104, "x" * 100_000)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = {r.doc_id: r.found for r in secrets.find_secrets(docs, secrets.fit_tagger(docs.where("doc_id < 80"))).collect()}
    assert all([s.kind for s in found[i]] == ["assign", "hex"] for i in range(80))
    assert found[100] == found[101] == found[102] == found[104] == []
    assert [(s.kind, s.start, s.end) for s in found[103]] == [("access", 0, 22)]
    assert [hidden[s.start : s.end] for s in found[None]] == [hidden.split('"')[1]]
    assert secrets.find_secrets(docs.limit(0), secrets.fit_tagger(docs.limit(0))).collect() == []


def test_short_secrets_and_those_without_digits_are_tagged(spark):
    # All credentials below are random characters made up for the test.
    rng = random.Random(6)
    rows = [(i, f'{made_up_line(30)} token = "{"".join(rng.choices("0123456789abcdef", k=40))}" {made_up_line(5)}') for i in range(80)]
    hidden = {100: "x7Kp9mQ2vLz", 101: "QrTvbnMKLpoi", 102: "Zk4!vB9#qLs1"}
    texts = [(100, f"then pwd: {hidden[100]} and more"), (101, f'passphrase = "{hidden[101]}"'), (102, f"my pwd={hidden[102]}, kept"), (103, "we met at 10:30")]
    docs = spark.createDataFrame(rows + texts, "doc_id long, text string")
    found = {r.doc_id: r.found for r in secrets.find_secrets(docs, secrets.fit_tagger(docs.where("doc_id < 80"))).collect()}
    for i, text in texts:
        assert [text[s.start : s.end] for s in found[i]] == [x for k, x in hidden.items() if k == i]


def test_runs_are_tagged_as_in_whole_texts():
    import numpy as np

    tagger, rng = secrets.Tagger(), np.random.default_rng(3)
    tagger.features[:] = rng.normal(-0.3, 0.7, len(tagger.features))
    tagger.moves += rng.normal(0, 0.3, (3, 3))
    tagged = secrets.secret_tagger(tagger)
    for _ in range(50):
        text = made_up_line(40)
        tokens, _, places = secrets.split_tokens(text)
        scores = [tagger.score(secrets.token_features(tokens, places.tolist(), i)) for i in range(len(tokens))]
        labels = tagger.decode(np.array(scores))
        assert sum(len(text[a:b].split()) for a, _, b in tagged(text)) == sum(x != secrets.OUTSIDE for x in labels)


def test_neighbouring_words_and_the_file_decide():
    # The value is made up for the test; only the word before it or the kind of file differs.
    value = "hT5kQ0zR7w"
    texts = {"settings": f"a = 1; b = 2; zone = {value}", "prose": f"we saw a zone = {value} and went on to the old mill by the river that day"}
    last = {}
    for name, text in texts.items():
        tokens, _, places = secrets.split_tokens(text)
        last[name] = set(secrets.token_features(tokens, places.tolist(), tokens.index(value)))
        tokens[tokens.index(value) - 1] = "other"
        assert set(secrets.token_features(tokens, places.tolist(), tokens.index(value))) != last[name]
    assert last["settings"] != last["prose"]
    tagger = secrets.Tagger()
    tagger.features[secrets.beside_feature("after", "zone")] = 20
    tagged = secrets.secret_tagger(tagger)
    assert [texts["prose"][a:b] for a, _, b in tagged(texts["prose"])] == [value]
    assert tagged(texts["prose"].replace("zone", "place")) == []


def test_text_of_many_secrets(spark):
    # All credentials below are random characters made up for the test.
    rng = random.Random(7)
    text = "\n".join(f"token = {''.join(rng.choices('0123456789abcdef', k=32))}" for _ in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs)).first().found
    assert sum(s.kind == "assign" for s in found) == sum(s.kind == "hex" for s in found) == 50_000


def test_insults_are_known_by_any_ending():
    import numpy as np
    import pyarrow as pa

    texts = [f"{made_up_line(20)} {'blorf' + RNG.choice(LEXICON) if i % 4 == 0 else 'blorf'}" for i in range(400)]  # a made-up insult
    words = toxicity.word_features(pa.array([*texts, None, ""]))
    none, truth = np.zeros((402, 0)), np.arange(402) % 4 == 0
    model = toxicity.LinearModel(0).fit(words[:300], none[:300], truth[:300].astype(float))
    assert ((model.scores(words[300:400], none[300:400]) >= 0.5) == truth[300:400]).all()
    assert len(words) == 402 and not len(words[400]) and not len(words[401])
