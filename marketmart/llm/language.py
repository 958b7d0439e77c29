"""Language of a text, and of the parts of a text that mixes languages.

Every word gets a score per language from the character sequences learnt for
it. Its script narrows the candidates first: a language whose training texts
never use a word's script can't claim the word while another one can. A
Viterbi pass then finds the labelling of all words with the highest total,
where each change of language costs a penalty, so that single odd words don't
break up a span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import held_out, read_table, sample_texts

SAMPLE_PER_LANGUAGE = 600
SAMPLE_MAX_BYTES = 32_768
SEQUENCES_PER_LANGUAGE = 20_000
SEQUENCE_LENGTH = 3
SWITCH_PENALTY = 12.0
WORD_LIMIT = 6.0
UNKNOWN = "und"
REMEMBERED_WORDS = 400_000

# First code point of each block of letters and the script it belongs to.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
_STARTS = [start for start, _ in SCRIPTS]

words_of = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def sequences(word: str) -> list[str]:
    """The overlapping character sequences of a word whose ends are marked."""
    marked = f" {word.lower()} "
    return [marked[i:i + SEQUENCE_LENGTH] for i in range(len(marked) - SEQUENCE_LENGTH + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the scripts each one uses, and log probabilities per character sequence."""

    languages: list[str]
    scripts: dict[str, list[bool]]
    scores: dict[str, list[float]]
    unseen: list[float]


class Labeller:
    """Labels texts; remembers the scores of recent words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places = {s: i for i, s in enumerate(model.scores, 1)}
        self.table = np.array([model.unseen, *model.scores.values()], "float32")
        self.known: dict[str, int] = {}
        self.rows = np.empty((4096, len(model.languages)), "float32")

    def learn(self, words: list[str]) -> None:
        """Compute the score rows of new words, all at once."""
        parts = [sequences(w) for w in words]
        places = np.fromiter((self.places.get(s, 0) for p in parts for s in p), "int64")
        starts = np.cumsum([0, *map(len, parts[:-1])])
        total = np.add.reduceat(self.table[places], starts, axis=0)
        total = np.maximum(total - total.max(axis=1, keepdims=True), -WORD_LIMIT)
        everyone = [True] * len(self.model.languages)
        users = np.array([self.model.scripts.get(script(w), everyone) for w in words])
        total = np.where(users, total, -2 * WORD_LIMIT)
        first, end = len(self.known), len(self.known) + len(words)
        while end > len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[first:end] = total - total.max(axis=1, keepdims=True)
        self.known.update(zip(words, range(first, end)))

    def label(self, texts: list[str | None]) -> Iterator[dict]:
        """Per text: the main language, its share of the letters, and the spans of each language."""
        for text in texts:
            words = words_of.findall(text) if text else []
            if not words or not self.model.languages:
                yield {"language": UNKNOWN, "share": 0.0, "spans": []}
                continue
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            if new := list({w for w in words if w not in self.known}):
                self.learn(new)
            chosen = best_path(self.rows[[self.known[w] for w in words]], SWITCH_PENALTY)
            letters = np.bincount(chosen, weights=list(map(len, words)), minlength=len(self.model.languages))
            top = int(letters.argmax())
            yield {"language": self.model.languages[top], "share": float(letters[top] / letters.sum()),
                   "spans": self.spans(text, words, chosen)}

    def spans(self, text: str, words: list[str], chosen: np.ndarray) -> list[dict]:
        """Stretches of words in one language, from the first letter to the last."""
        if (chosen == chosen[0]).all():
            return [{"start": text.index(words[0]), "end": text.rindex(words[-1]) + len(words[-1]),
                     "language": self.model.languages[chosen[0]]}]
        places = [m.span() for m in words_of.finditer(text)]
        cuts = [0, *(np.flatnonzero(np.diff(chosen)) + 1).tolist(), len(chosen)]
        return [{"start": places[a][0], "end": places[b - 1][1], "language": self.model.languages[chosen[a]]}
                for a, b in zip(cuts, cuts[1:])]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word (a row of ``scores``) on the path of highest total.

    Most texts need no search. A path with n switches has at most n + 1
    stretches outside the overall best language, so if none of them gains more
    than half the penalty, no change can pay.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores.astype("float64") - scores[:, [best]], axis=0)
    low = np.minimum.accumulate(np.concatenate([np.zeros((1, gain.shape[1])), gain[:-1]]), axis=0)
    if (gain - low).max() <= penalty / 2:
        return np.full(len(scores), best)
    total, came = scores[0].astype("float64").tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(total)), key=total.__getitem__)
        switch = total[top] - penalty
        came.append([i if value >= switch else top for i, value in enumerate(total)])
        total = [(value if value >= switch else switch) + s for value, s in zip(total, row)]
    at = max(range(len(total)), key=total.__getitem__)
    path = [at]
    for step in reversed(came):
        at = step[at]
        path.append(at)
    return np.array(path[::-1])


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """Learn a model from sample texts per language; languages without a word are left out."""
    counts: dict[str, Counter] = {}
    scripts: dict[str, Counter] = {}
    for language, samples in texts.items():
        words = Counter(w for t in samples if t for w in words_of.findall(t))
        if words:
            counts[language] = Counter()
            scripts[language] = Counter()
            for word, n in words.items():
                scripts[language][script(word)] += n
                for s in sequences(word):
                    counts[language][s] += n
    languages = sorted(counts)
    kept = {s for c in counts.values() for s, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:SEQUENCES_PER_LANGUAGE]}
    totals = [sum(counts[x].values()) + len(kept) for x in languages]
    return LanguageModel(
        languages,
        {name: users for name in {name for _, name in SCRIPTS}
         if any(users := [scripts[x][name] > 0.001 * sum(scripts[x].values()) for x in languages])},
        {s: [float(np.log((counts[x][s] + 0.5) / n)) for x, n in zip(languages, totals)] for s in sorted(kept)},
        [float(np.log(0.5 / max(totals, default=1))) for _ in languages])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` documents of each value of ``lang``; none held out."""
    return fit(sample_texts(docs, docs.select("doc_id", "lang"), "lang", per_language, SAMPLE_MAX_BYTES))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: language, share of letters in it, and spans.

    Spans are code-point positions from the first letter of a stretch to its
    last. NULL texts and texts without a letter are ``und`` with share 0 and no
    spans. A column already named ``to`` is replaced; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, share double, spans array<struct<start: int, end: int, language: string>>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        for texts in batches:
            yield pd.DataFrame(labeller.label(texts), columns=["language", "share", "spans"])

    return docs.withColumn(to, labelled(F.col(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with a model learnt from documents that state theirs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify(docs, train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.language").alias("lang_pred"),
        F.col("language.share").alias("score"), F.col("language.spans").alias("spans"))
