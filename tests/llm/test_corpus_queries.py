"""The corpus jobs over a folder of tables, each against a plain Python version of
what it returns.  All texts, credentials and notices are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import log10

import pytest

import corpus_pipeline
from ledgerlake.llm import corpus_queries as queries

BLANKS, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def _made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeioulmnrst", k=rng.randint(2, 9))) for _ in range(1500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.randint(5, 150)) for _ in range(60)]
    passage = prose(80)
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:8], texts[8:16])]
    near = prose(300).split()
    texts += [" ".join([*near[:k * 40], "other", *near[k * 40 + 1:]]) for k in range(6)]
    texts += [f"é {prose(9)} PassWord = 'Zx81kQ0pLm2v' {prose(3)} token:short api_key=aaaa.bbbb.cccc AKIA{'Q7' * 8} {'0af3' * 9}",
              f"漢字 {prose(4)} CC-BY 4.0, General Public License; {prose(4)} All rights\nreserved. all rights  reserved", "cc by", "cc by cc by"]
    texts += [texts[3], texts[3].replace(" ", "\n\t", 5), None, "", " \n", "one", "Two words", "12 34 56", "\x85  ", prose(8)]
    # One very long text that holds another one and repeats itself.
    texts.append(f"{prose(30_000)} {passage} {prose(5000)} {texts[20]} {passage}")
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = f"{spark.sparkContext.getCheckpointDir()}/corpus-queries"
    rows = [(i, t, None if i % 9 == 0 else "xy"[i % 2], None if i % 10 == 0 else "cab"[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def _rows(df, *columns):
    """Values of the columns by doc_id, each id once."""
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _held_out(doc_id, parts, rest):
    return zlib.crc32(str(doc_id).encode()) % parts == rest


def test_exact_copies(spark, folder, texts):
    same = {i: re.sub(BLANKS, " ", t or "") for i, t in texts.items()}
    size, first = Counter(same.values()), {}
    for i, t in same.items():
        first.setdefault(t, i)
    assert _rows(queries.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == {
        i: (first[t], size[t], first[t] == i, sha256(t.encode()).hexdigest()) for i, t in same.items()}


def test_similar_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD, _lower(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            joined = {group[a], group[b]}
            group = {i: min(joined) if g in joined else g for i, g in group.items()}
    assert _rows(queries.similar_groups(spark, folder), "n_shingles", "component_id") == {i: (len(sets[i]), group[i]) for i in texts}


def test_passages_removed(spark, folder, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest())
    assert _rows(queries.passages_removed(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert sum(e[1] > 0 for e in expected.values()) > 10


def test_secrets_found(spark, folder, texts):
    patterns = [("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32)]
    expected = {}
    for i, text in texts.items():
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, least) in enumerate(patterns)
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        count = Counter(f[1] for f in found)
        expected[i] = (count[0], count[1], count[2], sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest())
    found = queries.secrets_found(spark, folder)
    assert _rows(found, "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert max(expected.values())[:3] == (2, 1, 1)


def test_text_scores(spark, folder, texts):
    tokens = {i: [*re.findall(WORD, _lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if not _held_out(i, 5, 1) for w in ws)
    total = sum(counts.values())
    found = _rows(queries.text_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert row[:4] == (_held_out(i, 5, 1), len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert row[4] == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[i]), rel=1e-9)
        assert row[5] < 0


def test_license_notices(spark, folder, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        at = sorted((k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k:k + len(phrase)]) == phrase)
        expected[i] = (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({a[1] for a in at})))
    found = _rows(queries.license_notices(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert {i: row[:5] for i, row in found.items()} == expected
    assert all(set(row[4].split(",")) <= set(row[5].split(",")) and 0 <= row[6] <= 1 for row in found.values())


def test_mixed_sources(spark, folder, texts):
    size = {i: len(re.findall(WORD, t or "")) for i, t in texts.items()}
    source = {i: None if i % 10 == 0 else "cab"[i % 3] for i in texts}
    have = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("a", "b", "c", None)}
    weight, target, left = dict(zip(have, (5, 2, 1, 5))), {}, sum(have.values())
    while len(target) < len(have):
        share = {s: left * weight[s] / sum(weight[o] for o in have if o not in target) for s in have if s not in target}
        full = {s: 3 * have[s] for s in share if share[s] > 3 * have[s]} or share
        target |= full
        left -= sum(full.values())
    found = _rows(queries.mixed_sources(spark, folder), "size", "source_size", "target", "taken")
    for i, (words, of_source, aim, taken) in found.items():
        assert (words, of_source) == (size[i], have[source[i]]) and aim == pytest.approx(target[source[i]]) and 0 <= taken <= 3 * words
    assert found.keys() == texts.keys()
    assert _rows(queries.mixed_sources(spark, folder), "taken") == {i: row[3:] for i, row in found.items()}


def test_document_languages(spark, folder, texts):
    for i, (held_out, language, score) in _rows(queries.document_languages(spark, folder), "held_out", "lang_pred", "score").items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert held_out == _held_out(i, 4, 2) and 0 <= score <= 1 and (language in "xy" if letters else language == "und")


@needs_tokenizers
def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = {}, {}
    for r in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for i, rows in pieces.items():
        ids, at = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], 0
        for number, r in enumerate(sorted(rows, key=lambda r: r["piece"])):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r["length"]])
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, at, zlib.crc32(own))
            assert r["length"] == 2048 or number == 0
            at += r["length"]
        assert at == len(ids) and (len(rows) == 1 or at > 2048)
    for row in places.values():
        end = 0
        for offset, length in sorted(row):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(length for row in places.values() for _, length in row)
    assert len(places) <= -(-total // 2048) + 1


@needs_tokenizers
def test_pipeline_keeps_one_of_each_group(spark, folder, texts):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        assert spark.read.parquet(path).schema == docs.schema
        docs = spark.read.parquet(path)
        kept.append({r[0] for r in docs.select("doc_id").collect()})
    lettered = {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}
    assert kept[0] <= lettered
    assert kept[0] - kept[1] == {i for i in kept[0] if any(
        j < i and j in kept[0] and re.sub(BLANKS, " ", texts[i]) == re.sub(BLANKS, " ", texts[j]) for j in texts)}
    assert len(kept[2] & set(range(68, 74))) == 1 and len(kept[2] & set(range(60))) == len(kept[1] & set(range(60)))
    packed = {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed and packed <= kept[2]
