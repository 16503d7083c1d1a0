"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read a clause word by word. They know insults, threats, the
people these may be aimed at, negation and reported speech. A negation or a
report applies to what follows it, a negation only up to the next comma, so
"not bad, you idiot" is still an insult. A threat needs an intention before it
("I will kill you") or opens its phrase ("kill him"); a violent verb alone is
none. The composition gives a clause one of the patterns in ``PATTERNS``.

Insults are learned as word stems that labelled toxic texts use and clean ones
don't, so that inflected and compound forms match too. Three weights are fitted
to the same sample: one for any offence, one more for a direct one, and one more
for one aimed at someone. The last two can't fall below a floor, so an aimed
offence always weighs most, and a negated or reported one least.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import free_name, sampled_texts, small_batches

SAMPLE_TEXTS = 3000  # documents of each label that are learned from, at most
STEM_LETTERS = (4, 5, 6, 7, 8)  # lengths of stems tried besides whole words
MIN_EVIDENCE = 25.0  # log-likelihood ratio a stem needs
MIN_TEXTS = 3  # toxic texts that must use a stem
MIN_LIFT = 20.0  # times more frequent among toxic texts a stem must be

# Words of the closed classes, in English, German, French and Spanish. Threats are stems of violent verbs.
THREATS = tuple(
    "kill murder slaughter strangl hurt stab destroy töte umbring umzubring umgebracht ermord vernicht "
    "tuer tué assassin étrangl détrui matar asesin estrangul destrui destruy".split()
)
INTENTIONS = (
    "will i'll we'll he'll she'll they'll shall gonna going want wants should must deserve deserves "
    "werde werden wird wollen muss sollte sollten verdienst vais va vont veux veut doit mérites voy vamos van quiero debe mereces"
).split()
TARGETS = (
    "you your yours yourself he him himself she her herself they them these those people everyone du dich dir ihr euch sie ihn ihm "
    "tu te toi vous il elle ils elles eux tú usted ustedes él ella ellos ellas"
).split()
NEGATIONS = "not no never nobody neither isn't aren't don't won't nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split()
REPORTS = (
    "said says called calls wrote quoted reported alleged sagte nannte schrieb berichtete "
    "dit appelé écrit cité dijo llamó escribió citó"
).split()
OBJECTS = "dich ihn ihm euch te os vous".split()  # these may stand before the verb
CONTRASTS = "but aber sondern mais pero sino".split()

# What a matched clause can be, strongest first, with the weights that count for it: offence, direct, aimed.
PATTERNS = {
    "threat at someone": (1, 1, 1),
    "insult at someone": (1, 1, 1),
    "insult": (1, 1, 0),
    "threat": (1, 0, 0),
    "negated": (1, 0, 0),
    "reported": (1, 0, 0),
}
_NAMES = list(PATTERNS)
_COUNTED = np.array(list(PATTERNS.values()), dtype=float)
_PRIOR = np.array([1.5, 3.0, 0.5, -3.0])  # the three weights and the bias
_FLOOR = np.array([0.0, 1.5, 0.25, -np.inf])
_CLAUSE_ENDS = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
_SYMBOLS = re.compile(_WORD.pattern + "|,")

# Each transducer: (state, symbol) -> state; a missing entry keeps the state.
_AIM = {("", "target"): "aimed", ("aimed", "break"): ""}
_INTENT = {("", "intention"): "intended", ("intended", "break"): ""}
_NEGATION = {("", "negation"): "negated", ("negated", "break"): "", ("negated", "contrast"): ""}
_REPORT = {("", "report"): "reported", ("reported", "contrast"): ""}
_MACHINES = (_AIM, _INTENT, _NEGATION, _REPORT)


@dataclass
class Grammar:
    """Insult stems (whole words end in a space), the weights of an offence, and the bias."""

    stems: list[str]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        classes = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "intention": INTENTIONS, "contrast": CONTRASTS, "break": [","]}
        self.words = {word: name for name, words in classes.items() for word in words}
        self.words |= {s.rstrip(): "insult" for s in self.stems if s.endswith(" ")}
        self.starts = tuple(s for s in self.stems if not s.endswith(" "))
        self.finder = ahocorasick.Automaton()
        for s in [*THREATS, *(s.rstrip() for s in self.stems)]:
            self.finder.add_word(s, len(s))
        self.finder.make_automaton()

    def __reduce__(self):
        return Grammar, (self.stems, self.weights, self.bias)

    def symbol(self, word: str) -> str:
        if found := self.words.get(word):
            return found
        if self.starts and word.startswith(self.starts):
            return "insult"
        return "threat" if word.startswith(THREATS) else ""


def match_clause(clause: str, grammar: Grammar) -> str:
    """The strongest pattern of one lower-case clause, or an empty string."""
    states, found = [""] * len(_MACHINES), []
    waiting = ""  # a direct offence that a later word of the phrase may still aim at someone
    before = ","
    for word in _SYMBOLS.findall(clause.replace("’", "'")):
        symbol = grammar.symbol(word)
        states = [m.get((s, symbol), s) for m, s in zip(_MACHINES, states, strict=True)]
        aimed, intended, negated, reported = states
        if waiting and symbol in ("target", "break"):
            found.append(f"{waiting} at someone" if symbol == "target" else waiting)
            waiting = ""
        if symbol == "insult" or symbol == "threat" and (intended or before == ","):
            if reported or negated:
                found.append(reported or negated)
            elif aimed if symbol == "insult" else before in OBJECTS:
                found.append(f"{symbol} at someone")
            else:
                found += [waiting] * bool(waiting)
                waiting = symbol
        before = word
    return min([*found, *[waiting] * bool(waiting)], key=_NAMES.index, default="")


def count_patterns(text: str, grammar: Grammar) -> np.ndarray:
    """How many clauses of a whole text match each pattern.

    An Aho-Corasick search finds insults and threats; only clauses around
    them are read by the transducers.
    """
    low, counts, clause_end = text.lower(), np.zeros(len(_NAMES)), -1
    if not len(grammar.finder):
        return counts
    for end, length in grammar.finder.iter(low):
        start = end - length + 1
        if start < clause_end or start and low[start - 1].isalpha():
            continue
        before = max(low.rfind(c, max(clause_end, 0), start) for c in ".!?;:\n")
        ahead = _CLAUSE_ENDS.search(low, end + 1)
        stop = ahead.start() if ahead else len(low)
        if pattern := match_clause(low[max(before + 1, clause_end, 0) : stop], grammar):
            counts[_NAMES.index(pattern)] += 1
            clause_end = stop
    return counts


def evidence_of(counts: np.ndarray) -> np.ndarray:
    """What the weights apply to: offences, direct and aimed ones, each as log2(1 + n)."""
    return np.log2(1 + counts @ _COUNTED)


def score(counts: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Probabilities from pattern counts."""
    return 1 / (1 + np.exp(-(evidence_of(counts) @ grammar.weights + grammar.bias)))


def _contexts(text: str) -> dict[str, set[int]]:
    """The stems of a text, each with hashes of the four words on both sides."""
    words = _WORD.findall(text.lower())
    found: dict[str, set[int]] = {}
    for k, word in enumerate(words):
        context = zlib.crc32(" ".join([*words[max(k - 4, 0) : k], "", *words[k + 1 : k + 5]]).encode())
        for s in {word + " " if len(word) > 2 else "", *(word[:n] for n in STEM_LETTERS if len(word) >= n)} - {""}:
            found.setdefault(s, set()).add(context)
    return found


def _stems_of(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w + " " for w in words if len(w) > 2} | {w[:n] for n in STEM_LETTERS for w in words if len(w) >= n}


def learn_stems(toxic: list[str], clean: list[str]) -> list[str]:
    """Stems that toxic texts use far more often than clean ones.

    Near copies would lend their chance words weight, so a text counts for a stem
    only if no earlier text has it between the same words. Of nested stems, the one with
    most evidence stays, and the longest of equal ones: it matches least else.
    """
    seen: Counter = Counter()
    around: dict[str, set[int]] = {}
    for text in toxic:
        for s, contexts in _contexts(text).items():
            seen[s] += contexts.isdisjoint(around.setdefault(s, set()))
            around[s] |= contexts
    n_toxic, n_clean = len(toxic), max(len(clean), 1)
    known = {*TARGETS, *NEGATIONS, *REPORTS, *INTENTIONS, *CONTRASTS, *THREATS}
    candidates = {s for s, n in seen.items() if n >= MIN_TEXTS and s.rstrip() not in known}
    also = Counter(s for t in clean for s in _stems_of(t) & candidates)

    evidence = {}
    for s in candidates:
        a, b = seen[s], also[s]
        share = (a + b) / (n_toxic + n_clean)
        ratio = 2 * (a * math.log(a / (n_toxic * share)) + (b * math.log(b / (n_clean * share)) if b else 0))
        if ratio >= MIN_EVIDENCE and a / n_toxic >= MIN_LIFT * (b + 0.5) / (n_clean + 1):
            evidence[s] = round(ratio, 6)
    stems: list[str] = []
    for s in sorted(evidence, key=lambda s: (-evidence[s], s.endswith(" "), -len(s), s)):
        if not s.startswith(tuple(stems)) and not any(t.startswith(s) for t in stems):
            stems.append(s)
    return stems


def fit(toxic: list[str], clean: list[str]) -> Grammar:
    """Learn stems, then the weights by logistic regression drawn towards the prior, none below its floor."""
    grammar = Grammar(learn_stems(toxic, clean), _PRIOR[:-1], float(_PRIOR[-1]))
    if not toxic or not clean:
        return grammar
    x = evidence_of(np.array([count_patterns(t, grammar) for t in [*toxic, *clean]]))
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    w = _PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) + (w - _PRIOR)
        free = (w > _FLOOR) | (gradient < 0)
        curvature = (x.T * (p * (1 - p))) @ x + np.eye(len(w))
        w[free] -= np.linalg.solve(curvature[np.ix_(free, free)], gradient[free])
        w = np.maximum(w, _FLOOR)
    return Grammar(grammar.stems, w[:-1], float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Grammar:
    """Learn from a bounded sample of the documents that ``labels`` (doc_id, toxic: 1 or 0) covers."""
    texts = sampled_texts(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")), sample_texts)
    return fit([t for y, t in texts if y == "1"], [t for y, t in texts if y == "0"])


def with_toxicity(docs: DataFrame, grammar: Grammar, column: str = "toxicity") -> DataFrame:
    """Add the score of each whole text, from 0 to 1; null and empty texts get the score of no match."""
    sent = small_batches(docs.sparkSession).sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            counts = np.array([count_patterns(t or "", sent.value) for t in texts]).reshape(-1, len(_NAMES))
            yield pd.Series(score(counts, sent.value))

    return docs.withColumn(column, toxicity(F.col("text").cast("string")))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """Documents that score below the threshold, with their own columns."""
    name = free_name(docs, "toxicity")
    return with_toxicity(docs, grammar, name).where(F.col(name) < threshold).drop(name)
