"""Toxicity scores from a weighted grammar of insults, threats and their context.

Words are first mapped to symbols: ``insult`` (a lexicon learned from labelled
documents, of words and word stems in any language), ``threat``, ``target``,
``negation`` and ``report`` (short lists of common words). Two small
transducers then read the symbols of each clause:

* the *scope* transducer rewrites an insult or threat after a negation or a
  verb of reported speech as ``denied`` or ``quoted``;
* the *aim* transducer marks those aimed at a target in the same clause, and
  keeps a threat only if it has one.

They are composed into one transducer, so a clause is read once. What it puts
out are kinds of matched clauses, such as ``aimed insult`` or ``quoted
threat``. Each kind's weight is the log-odds with which it occurs in toxic and
in clean labelled documents; a document's score combines the weights of the
kinds it holds and lacks.

Defined results: null and empty texts hold no match and get the score of a
document without any; without labels of both values all scores are 0. Repeated
rows give repeated results, and other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.words import rows_of, split_words, text_slices

# Common words of English, German, French and Spanish that set a clause's sense.
WORDS = {
    "threat": "kill hurt beat burn destroy töten umbringen schlagen verbrennen tuer frapper brûler matar golpear quemar",
    "target": "you your u du dich dir dein ihr euch tu te toi vous votre tú ti usted ustedes they them he she him her",
    "negation": "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

TOXIC_SAMPLE = 4_000  # labelled toxic documents the lexicon and weights are learned from, at most
CLEAN_SAMPLE = 12_000  # labelled clean documents, at most

FREQUENT = 0.1  # of the toxic documents hold a term that is taken without further evidence

_PREFIXES = (4, 5, 6, 7, 8)
_OTHER, _END = 0, "end"
_SYMBOLS = ["other", "insult", *WORDS]

Transducer = dict[tuple[str, str], tuple[str, str | None]]


def scope_transducer() -> Transducer:
    """Insults and threats become denied or quoted ones after such a word in their clause."""
    arcs: Transducer = {}
    prefixes = {"plain": "", "denied": "denied ", "quoted": "quoted "}
    for state, prefix in prefixes.items():
        arcs[state, "negation"] = ("denied", None)
        arcs[state, "report"] = ("quoted", None)
        arcs[state, "target"] = (state, "target")
        arcs[state, _END] = ("plain", _END)
        for symbol in ("insult", "threat"):
            arcs[state, symbol] = (state, prefix + symbol)
    return arcs


def aim_transducer() -> Transducer:
    """Marks what has a target in its clause; a threat without one is no match."""
    arcs: Transducer = {}
    for prefix in ("", "denied ", "quoted "):
        insult, threat = prefix + "insult", prefix + "threat"
        arcs["plain", insult] = ("plain", insult)
        arcs["aimed", insult] = ("aimed", "aimed " + insult)
        arcs["plain", threat] = (threat, None)
        arcs["aimed", threat] = ("aimed", "aimed " + threat)
        arcs[threat, "target"] = ("aimed", "aimed " + threat)
        arcs[threat, _END] = ("plain", None)
        for other in ("", "denied ", "quoted "):
            arcs[threat, other + "insult"] = (threat, other + "insult")
            arcs[threat, other + "threat"] = (threat, None)
    arcs |= {(state, "target"): ("aimed", None) for state in ("plain", "aimed")}
    return arcs | {(state, _END): ("plain", None) for state in ("plain", "aimed")}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` puts out to ``second``; both start in ``plain``."""
    arcs: Transducer = {}
    todo, seen = [("plain", "plain")], {("plain", "plain")}
    while todo:
        one, two = todo.pop()
        for (state, symbol), (one_next, middle) in first.items():
            if state != one:
                continue
            two_next, out = (two, None) if middle is None else second[two, middle]
            arcs[f"{one}/{two}", symbol] = (f"{one_next}/{two_next}", out)
            if (one_next, two_next) not in seen:
                seen.add((one_next, two_next))
                todo.append((one_next, two_next))
    return arcs


GRAMMAR = compose(scope_transducer(), aim_transducer())


def matches(symbols: Iterable[str]) -> Counter[str]:
    """Kinds of matches in a text's symbols; ``end`` closes each clause."""
    state, found = "plain/plain", Counter()
    for symbol in symbols:
        state, out = GRAMMAR[state, symbol]
        if out is not None:
            found[out] += 1
    return found


def bare(word: str) -> str:
    """A word in lower case without the marks around it."""
    start, end = 0, len(word)
    while start < end and not word[start].isalpha():
        start += 1
    while end > start and not word[end - 1].isalpha():
        end -= 1
    return word[start:end].lower()


def terms(word: str) -> list[str]:
    """What can stand for a word in the lexicon: the word itself, and its stems marked by ``*``."""
    word = bare(word)
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)] if word else []


def text_symbols(texts: pa.Array, lexicon: frozenset[str]) -> Iterator[tuple[int, list[str]]]:
    """``(row, symbols)`` of each text that holds an insult or a threat."""
    offsets, words = split_words(texts)
    if not len(words):
        return
    listed = {word: symbol for symbol, own in WORDS.items() for word in own.split()}
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    codes = np.array(
        [
            _SYMBOLS.index("insult" if not lexicon.isdisjoint(terms(word)) else listed.get(bare(word), "other"))
            for word in distinct
        ]
    )
    ends = np.array([word[-1] in ".!?;" for word in distinct])
    indices = coded.indices.to_numpy()
    codes, ends, rows = codes[indices], ends[indices], rows_of(offsets)
    strong = (codes == _SYMBOLS.index("insult")) | (codes == _SYMBOLS.index("threat"))
    for row in np.unique(rows[strong]):
        own = slice(offsets[row], offsets[row + 1])
        symbols = []
        for at in np.flatnonzero((codes[own] != _OTHER) | ends[own]):
            if codes[own][at] != _OTHER:
                symbols.append(_SYMBOLS[codes[own][at]])
            if ends[own][at]:
                symbols.append(_END)
        yield int(row), [*symbols, _END]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a bounded number of labelled documents, drawn by a hash of their id."""
    order = F.xxhash64("doc_id")
    parts = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order, "doc_id").limit(most)
        for value, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))
    ]
    chosen = parts[0].unionByName(parts[1])
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_terms(known: frozenset[str] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's distinct terms, or those of them that are ``known``."""

    def found_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, words = split_words(batch.column("text"))
            coded = words.dictionary_encode() if len(words) else pa.array([""]).dictionary_encode()
            by_code = [terms(word) for word in coded.dictionary.to_pylist()]
            if known is not None:
                by_code = [[term for term in own if term in known] for own in by_code]
            some = np.array([bool(own) for own in by_code])
            indices = coded.indices.to_numpy()
            found = []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                own = indices[start:end]
                found.append(list({term for code in np.unique(own[some[own]]) for term in by_code[code]}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"]
            )

    return found_terms


def learn_lexicon(sample: DataFrame, support: float = 0.01, share: float = 0.02) -> frozenset[str]:
    """Terms that mark toxic documents: found in ``support`` of them at least, and
    relatively ``1 / share`` times as often as in clean ones.

    Terms that mark a tenth of the toxic documents are taken first. The rest
    are taken one by one, each time the one that explains the most documents
    that no earlier term explains, so words that merely occur beside an insult
    stay out.
    """

    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return frozenset()
    common = (
        sample.where("toxic = 1")
        .mapInArrow(document_terms(None), "toxic int, terms array<string>")
        .select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .where(F.col("count") >= max(2, support * sizes[1]))
    )
    # A text has so many terms on average, so at most 1 / support times as many are that common.
    candidates = frozenset(row.term for row in common.collect())
    bad, good = [], Counter()
    for row in sample.mapInArrow(document_terms(candidates), "toxic int, terms array<string>").toLocalIterator():
        if row.toxic:
            bad.append(frozenset(row.terms))
        else:
            good.update(row.terms)
    clean = {term: good[term] / sizes[0] * sizes[1] for term in candidates}
    total = Counter(term for own in bad for term in own)
    marks = {term for term in candidates if clean[term] <= share * total[term]}
    # Of terms that mark the same documents, the longest is the most specific.
    worth = lambda term, docs: (docs - clean[term] / share, len(term.rstrip("*")), term)
    frequent = sorted((term for term in marks if total[term] >= FREQUENT * sizes[1]), key=lambda term: -len(term.rstrip("*")))
    lexicon: set[str] = set()
    for term in frequent:
        longer = sum(total[own] for own in lexicon if own.startswith(term.rstrip("*")))
        if longer < 0.9 * total[term]:
            lexicon.add(term)
    rest = [own & marks for own in bad if lexicon.isdisjoint(own)]
    while gain := Counter(term for own in rest for term in own):
        best = max(gain, key=lambda term: worth(term, gain[term]))
        if gain[best] - clean[best] / share < max(2, support / 4 * sizes[1]):
            break
        lexicon.add(best)
        rest = [own for own in rest if best not in own]
    return frozenset(lexicon)


def score_matches(docs: DataFrame, lexicon: frozenset[str], weigh: dict[str, tuple[float, float]], base: float) -> DataFrame:
    """All columns of ``docs`` plus ``score``; ``weigh`` has the log-odds of each kind if present and if absent."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = base + sum(absent for _, absent in weigh.values())
        for batch in text_slices(batches):
            odds = np.full(batch.num_rows, none)
            for row, symbols in text_symbols(batch.column("text"), lexicon):
                odds[row] += sum(weigh[kind][0] - weigh[kind][1] for kind in matches(symbols) if kind in weigh)
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{fields}, score double")


def learn_weights(sample: DataFrame, lexicon: frozenset[str]) -> tuple[dict[str, tuple[float, float]], float]:
    """Log-odds of toxic against clean for each kind of match, present and absent, and of any document."""

    def kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            toxic = batch.column("toxic").to_pylist()
            found = [(toxic[row], kind) for row, own in text_symbols(batch.column("text"), lexicon) for kind in matches(own)]
            found += [(value, "") for value in toxic]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in found], pa.int32()), pa.array([k for _, k in found], pa.string())], ["toxic", "kind"]
            )

    counts = {(r.kind, r.toxic): r["count"] for r in sample.mapInArrow(kinds, "toxic int, kind string").groupBy("toxic", "kind").count().collect()}
    bad, good = counts.get(("", 1), 0), counts.get(("", 0), 0)
    if not bad or not good:
        return {}, -500.0
    weigh = {}
    for kind in {kind for kind, _ in counts if kind}:
        p, q = ((counts.get((kind, value), 0) + 0.5) / (size + 1) for value, size in ((1, bad), (0, good)))
        weigh[kind] = (float(np.log(p / q)), float(np.log((1 - p) / (1 - q))))
    return weigh, float(np.log(bad / good))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document; ``predicted`` is 1 from a score of 0.5.

    Labels of documents whose ``crc32(doc_id) mod 5`` is 0 are held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    sample = labelled_sample(docs, labels).persist()
    lexicon = learn_lexicon(sample)
    weigh, base = learn_weights(sample, lexicon)
    sample.unpersist()
    scored = score_matches(docs.withColumn("held_out", held_out), lexicon, weigh, base)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
