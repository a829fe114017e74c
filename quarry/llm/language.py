"""Language identification: word scores, and the cheapest labelling of each text with languages.

A word is scored for each language by the character trigrams it is made of. The
script of a word narrows the candidates to languages that are written in it.
Viterbi's algorithm then labels the words of a text so that the sum of scores,
less a penalty for each change of language, is largest; a text in two languages
falls into spans. The language with most letters is that of the text, and the
share of its letters is the score.

Null texts and texts without letters are `und` with score 0, and so is every
text if there was nothing to learn from. Of languages with equally many letters in
a text, the first by name is taken. Rows that repeat are labelled alike.

Of each language the `grams` most frequent trigrams are known, with their scores in
sparse form. Memory therefore grows with the languages, and not with their product
with all trigrams. Texts are taken in smaller portions where there are many languages.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.operators.joins import broadcast_if_small

UNKNOWN = "und"
TEXT_BYTES = 16_000_000
CACHED_WORDS = 150_000
#: Scores of words that are kept, or at work for one portion of texts, in all languages together.
SCORES = 4_000_000

_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")

#: First code points of the ranges of the main scripts, and their names.
_SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0F00, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
]
_SCRIPT_STARTS = [start for start, _ in _SCRIPTS]


def script_of(word: str) -> str:
    return _SCRIPTS[bisect(_SCRIPT_STARTS, ord(word[0])) - 1][1]


class LanguageModel:
    """Log-probabilities of trigrams by language, learned from a table of lang, gram and n."""

    def __init__(self, counts: pa.Table, penalty: float) -> None:
        langs, grams = (counts[name].combine_chunks().dictionary_encode() for name in ("lang", "gram"))
        order = np.argsort(np.array(langs.dictionary.to_pylist(), object))
        self.languages = [langs.dictionary[i].as_py() for i in order.tolist()]
        self.penalty = penalty
        lang, gram = np.argsort(order)[langs.indices.to_numpy()], grams.indices.to_numpy()
        n, size = counts["n"].to_numpy().astype(np.float64), len(order)
        names = grams.dictionary.to_pylist()
        self.grams = {name: i for i, name in enumerate(names)}

        total = np.maximum(np.bincount(lang, n, size), 1)
        #: The score of a trigram in a language that does not know it.
        self.unknown = np.log(0.1 / total)
        by_gram = np.argsort(gram, kind="stable")
        self.gram_langs = lang[by_gram].astype(np.int32)
        self.gram_gains = (np.log((n + 0.1) / total[lang]) - self.unknown[lang])[by_gram].astype(np.float32)
        self.gram_starts = np.searchsorted(gram[by_gram], np.arange(len(names) + 2))

        # A script belongs to a language if over a hundredth of its trigrams begin in it.
        scripts = sorted({name for _, name in _SCRIPTS})
        script = np.array([scripts.index(script_of(name.strip())) for name in names], np.int64)
        shares = np.bincount(script[gram] * size + lang, n, len(scripts) * size).reshape(len(scripts), size) > 0.01 * total
        self.scripts = {name: np.where(own, 0, -np.inf) for name, own in zip(scripts, shares) if own.any()}
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.new_words: list[str] = []
        self.word_scores = np.zeros((0, len(self.languages)))
        self.word_letters = np.zeros(0, np.int32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """For each word its place in `word_scores` and `word_letters`, once `score_new_words` has run."""
        known = self.known
        for word in set(words).difference(known):
            known[word] = len(known)
            self.new_words.append(word)
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))

    def score_new_words(self) -> None:
        parts = [self.new_words[i : i + 10_000] for i in range(0, len(self.new_words), 10_000)]
        self.word_scores = np.concatenate([self.word_scores, *map(self._scores, parts)])
        self.word_letters = np.concatenate([self.word_letters, np.fromiter(map(len, self.new_words), np.int32)])
        self.new_words = []

    def _scores(self, words: list[str]) -> np.ndarray:
        size, missing = len(self.languages), len(self.grams)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        get = self.grams.get
        grams = np.array([get(padded[i : i + 3], missing) for word in words for padded in (f" {word} ",) for i in range(len(word))])
        counts = np.diff(self.gram_starts)[grams]
        places = np.arange(counts.sum()) + np.repeat(self.gram_starts[grams] - np.cumsum(counts) + counts, counts)
        word = np.repeat(np.repeat(np.arange(len(words)), lengths), counts)
        gains = np.bincount(word * size + self.gram_langs[places], self.gram_gains[places], len(words) * size)
        scores = lengths[:, None] * self.unknown + gains.reshape(len(words), size)
        for i, script in enumerate(map(script_of, words)):
            if script in self.scripts:
                scores[i] += self.scripts[script]
        return scores


def fit_language_model(labelled: DataFrame, rows_per_language: int = 1000, penalty: float = 12.0, grams: int = 20_000) -> LanguageModel:
    """Learn from about `rows_per_language` whole texts of each value of lang, drawn by a hash of their rows."""
    drawn = F.pmod(F.xxhash64(*[name for name in ("doc_id", "text") if name in labelled.columns], F.lit(11)), F.lit(2**30)) / 2.0**30
    labelled = labelled.select("text", "lang", drawn.alias("drawn")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg((rows_per_language / F.count("*")).alias("share"))
    sample = labelled.join(broadcast_if_small(sizes), "lang").where("drawn < share")
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)).alias("word")
    words = sample.select("lang", word).groupBy("lang", "word").count()
    starts = F.sequence(F.lit(1), F.length("word"))
    found = F.transform(starts, lambda i: F.concat(F.lit(" "), "word", F.lit(" ")).substr(i, F.lit(3)))
    counts = words.select("lang", F.explode(found).alias("gram"), "count").groupBy("lang", "gram").agg(F.sum("count").alias("n"))
    frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    counts = counts.withColumn("place", frequent).where(F.col("place") <= grams)
    return LanguageModel(counts.select("lang", "gram", "n").orderBy("lang", "gram").toArrow(), penalty)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans: (lang, start, end) as positions of words, the end exclusive."""
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
        "spans array<struct<lang: string, start: int, end: int>>"
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_identify, model=shared), schema)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with their language set as lang. Those without any letter are dropped, and no others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_accept, model=shared), docs.schema)


def _portion(model: LanguageModel) -> int:
    """Bytes of text whose words, in all languages, are about as many scores as may be at work."""
    return min(TEXT_BYTES, max(100_000, TEXT_BYTES * 16 // max(1, len(model.languages))))


def _identify(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    span = pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()})
    for batch in slices(batches, "text", _portion(model.value)):
        langs, scores, spans = _label(batch["text"].to_pylist(), model.value)
        columns = [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores), pa.array(spans, pa.list_(span))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])


def _accept(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _portion(model.value)):
        texts = batch["text"].to_pylist()
        langs, _, _ = _label(texts, model.value)
        at = batch.schema.get_field_index("lang")
        batch = batch.set_column(at, batch.schema.field(at), pa.array(langs, batch.schema.field(at).type))
        yield batch.filter(pa.array([bool(text and _WORDS.search(text)) for text in texts], pa.bool_()))


def _label(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    langs, shares, spans = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
    if len(model.known) > min(CACHED_WORDS, SCORES // max(1, len(model.languages))):
        model.clear()
    numbers = [model.numbers(_WORDS.findall(text.lower()) if text else []) for text in texts]
    model.score_new_words()
    counts = np.array([len(n) for n in numbers], np.int64)
    if not counts.sum() or not model.languages:
        return langs, shares, spans
    numbers = np.concatenate(numbers)
    letters = model.word_letters[numbers]
    starts = np.concatenate([[0], np.cumsum(counts)])
    path = _viterbi(model.word_scores, numbers, starts, model.penalty)
    row = np.repeat(np.arange(len(texts)), counts)
    n = len(model.languages)
    by_language = np.bincount(row * n + path, letters, len(texts) * n).reshape(-1, n)
    new = np.ones(len(path), bool)
    new[1:] = (path[1:] != path[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(path)]):
        i = row[begin]
        spans[i].append({"lang": model.languages[path[begin]], "start": begin - starts[i], "end": end - starts[i]})
    for i in np.flatnonzero(counts):
        langs[i] = model.languages[int(by_language[i].argmax())]
        shares[i] = by_language[i].max() / by_language[i].sum()
    return langs, shares, spans


def _viterbi(scores: np.ndarray, numbers: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; all texts advance by a word at a time, the longest first."""
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    begins, lengths = starts[order], -counts[order]
    total = np.zeros((len(order), scores.shape[1]))
    stays = np.ones((len(numbers), scores.shape[1]), bool)
    before = np.zeros(len(numbers), np.int32)
    active = np.searchsorted(lengths, -np.arange(int(-lengths[0])), side="left")
    for step, n in enumerate(active.tolist()):
        at, now = begins[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            change = now[np.arange(n), best][:, None] - penalty
            stays[at], before[at] = now >= change, best
            np.maximum(now, change, out=now)
        now += scores[numbers[at]]
    state, path = total.argmax(axis=1), np.zeros(len(numbers), np.int32)
    for step, n in reversed(list(enumerate(active.tolist()))):
        at = begins[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], before[at])
    return path
