"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur in sample text
of a language. The closer the text is to that language, the longer its
phrases and the fewer it needs; the language needing fewest phrases a
character wins. A suffix automaton of the sample text finds each phrase in
one step a character.

Cross-parsing works on letters only: every run of other characters counts as
one space, and case is ignored. The most frequent letters have a symbol each;
every other letter is spelled as the digits of its code point, so the letters
of any script can match.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import free_name, sampled_texts, small_batches

UNDETERMINED = "und"
SAMPLE_TEXTS = 100  # documents a language is learned from, at most
UNSEEN_CHARS = 2_000  # characters of one part of what is left, to which the limit of a language is set
SAMPLE_CHARS = 24_000  # symbols of them that go into its automaton, at most
ALPHABET = 62  # most frequent letters, which have a symbol each
BLOCK = 1024  # a phrase never runs across the border of two blocks of so many symbols
UNSEEN = 200  # letters that a text needs to tell how well its language fits
SPARE = 3  # phrases that any text may need more, so that short texts get the benefit of the doubt

_CODES = 0x110000  # number of code points
_DIGITS = 5  # hexadecimal digits that spell a letter
_SPACE, _SPELLED = 0, 1
_ZERO = ALPHABET + 2  # symbol of the digit 0; the other 15 follow


@dataclass
class Model:
    """Languages, the symbol of each code point, and their automata in one table.

    ``table[state + symbol]`` is the next state (a multiple of the row width,
    which is even), plus 1 where the phrase ends before this symbol. A text that
    needs more than ``limits`` phrases a symbol isn't in the language.
    """

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    limits: np.ndarray


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the root."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in following[p]:
            following[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = following[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = split
                while p >= 0 and following[p].get(symbol) == q:
                    following[p][symbol] = split
                    p = link[p]
        last = new
    return following


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def _letters(text: str, symbols: np.ndarray) -> np.ndarray:
    """Symbols of a text with each run of non-letters as one space."""
    codes = _code_points(text)
    found = symbols[codes]
    if (found == _SPELLED).any():
        codes = _code_points(text.lower())
        found = symbols[codes]
    space = found == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    found = found[keep]
    spelled = found == _SPELLED
    if not spelled.any():
        return found
    size = np.where(spelled, _DIGITS, 1)
    first, letters = (np.cumsum(size) - size)[spelled], codes[keep][spelled]
    found = np.repeat(found, size)
    for place in range(_DIGITS):
        found[first + place] = _ZERO + (letters >> 4 * (_DIGITS - 1 - place) & 15)
    return found


def fit(texts: list[tuple[str, str]], sample_chars: int = SAMPLE_CHARS) -> Model:
    """Learn languages from (language, text) pairs.

    A language's texts take turns of 400 characters, so that one long text
    can't fill its sample.
    """
    letters = Counter(c for _, text in texts for c in text.lower() if c.isalpha())
    symbols = np.array([_SPELLED if chr(c).isalpha() else _SPACE for c in range(_CODES)], dtype=np.uint8)
    for k, (c, _) in enumerate(letters.most_common(ALPHABET)):
        symbols[ord(c)] = k + 2
        if len(c.upper()) == 1:
            symbols[ord(c.upper())] = k + 2
    width = _ZERO + 16
    tables, roots, languages, offset = [], [], sorted({lang for lang, _ in texts}), 0
    unseen = []
    for lang in languages:
        own = [text for k, text in texts if k == lang]
        pieces, start = [], 0
        while sum(map(len, pieces)) < sample_chars and any(len(t) > start for t in own):
            pieces += [t[start : start + 400] for t in own if len(t) > start]
            start += 400
        used = int(np.searchsorted(np.cumsum([len(p) + 1 for p in pieces]), sample_chars)) + 1
        unseen.append(pieces[used:] + [t[k : k + UNSEEN_CHARS] for t in own for k in range(start, len(t), UNSEEN_CHARS)])
        following = _automaton(_letters(" ".join(pieces)[:sample_chars], symbols)[:sample_chars].tolist())
        table = np.zeros((len(following), width), dtype=np.int32)
        table[:] = offset + 1
        for symbol, state in following[0].items():
            table[:, symbol] = offset + state * width + 1
        for state, steps in enumerate(following):
            for symbol, to in steps.items():
                table[state, symbol] = offset + to * width
        tables.append(table.ravel())
        roots.append(offset)
        offset += table.size
    table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    model = Model(languages, symbols, table, np.array(roots, np.int32), np.full(len(languages), np.inf))
    for k, own in enumerate(unseen):
        model.limits[k] = _limit(own, k, model)
    return model


def _limit(unseen: list[str], language: int, model: Model) -> float:
    """Halfway between the worst text of a language outside its sample and random letters; infinite without such texts.

    Texts nearer to another language are mislabelled and don't count.
    """
    long = [t for t in unseen if sum(map(str.isalpha, t)) >= UNSEEN]
    if not long:
        return np.inf
    letters = sorted({c for t in long for c in t.lower() if c.isalpha()})
    noise = "".join(random.Random(6).choices([*letters, " "], k=20_000))
    lengths, total = phrases([*long, noise], model)
    needed = total[:, language] / lengths
    worst = needed[:-1][total[:-1].argmin(axis=1) == language].max(initial=0)
    return float((worst + needed[-1]) / 2) if worst else np.inf


def phrases(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its number of symbols, and the phrases it needs in each language.

    All blocks of all texts advance together, one symbol a step, so the work
    is done on whole arrays whatever the lengths of the texts.
    """
    parts = [_letters(t, model.symbols) for t in texts]
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(parts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = np.repeat(np.cumsum(lengths) - lengths, blocks) + nth * BLOCK
    size = np.minimum(lengths[owner] - nth * BLOCK, BLOCK)
    order = np.argsort(-size, kind="stable")
    owner, start, size = owner[order], start[order], size[order]
    active = np.searchsorted(-size, -np.arange(1, BLOCK + 1), side="right")
    state = np.repeat(model.roots[:, None], len(owner), axis=1)
    ended = np.zeros_like(state)
    for step, n in enumerate(active):
        if not n:
            break
        symbol = flat[start[:n] + step]
        for row, count in zip(state, ended, strict=True):
            to = model.table[row[:n] + symbol]
            count[:n] += to & 1
            row[:n] = to & -2
    total = np.stack([np.bincount(owner, weights=e + 1, minlength=len(parts)) for e in ended], axis=1)
    return lengths, total


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score from 0 to 1, as ``assess`` gives them."""
    return assess(texts, model)[:2]


def assess(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, a score from 0 to 1, and whether the text fits that language.

    The score compares the best language with the next: 0.5 when both need
    equally many phrases, nearer to 1 the more the other needs. Texts that are
    null or hold no letter are ``und`` with score 0; ties go to the first
    language in alphabetical order. Letter junk and texts in a language that
    wasn't learned don't fit the one that is nearest to them.
    """
    plain = [t or "" for t in texts]
    lengths, total = phrases(plain, model)
    has_letter = np.array([any(map(str.isalpha, t)) for t in plain], dtype=bool)
    if not len(model.languages) or not len(plain):
        return [UNDETERMINED] * len(plain), np.zeros(len(plain)), np.zeros(len(plain), dtype=bool)
    best = total.argmin(axis=1)
    ordered = np.sort(total, axis=1)
    first = ordered[:, 0]
    second = ordered[:, 1] if total.shape[1] > 1 else lengths + 1.0
    score = np.where(has_letter, np.clip(second / np.maximum(first + second, 1e-9), 0, 1), 0.0)
    # The last phrase of a block may be cut short, so it doesn't count against the text.
    fits = has_letter & (first + lengths // -BLOCK <= model.limits[best] * np.maximum(lengths, 1) + SPARE)
    return [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter, strict=True)], score, fits


def learn_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Learn every language named in ``lang`` from a bounded sample of its documents."""
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    return fit(sampled_texts(labelled, labels, sample_texts), sample_chars)


def with_language(docs: DataFrame, model: Model, column: str = "language") -> DataFrame:
    """Add a struct column (lang_pred, score, fits) that depends on the text alone.

    The model (a few MB, bounded by the sample) is sent to the executors once.
    Every other column, and every row, stays as it is.
    """
    sent = small_batches(docs.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, fits boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found: list[str] = []
            scores, fitting = [], []
            for at in range(0, len(texts), 1000):
                names, score, fits = assess(texts.iloc[at : at + 1000].tolist(), sent.value)
                found += names
                scores.append(score)
                fitting.append(fits)
            columns = {"score": np.concatenate([[], *scores]), "fits": np.concatenate([np.zeros(0, dtype=bool), *fitting])}
            yield pd.DataFrame({"lang_pred": found} | columns)

    return docs.withColumn(column, language(F.col("text").cast("string")))


def keep_known_language(docs: DataFrame, model: Model) -> DataFrame:
    """Documents in a learned language, with their own columns.

    A document goes when its text is null, holds no letter or needs more
    phrases than texts of the nearest language do.
    """
    name = free_name(docs, "language")
    told = with_language(docs, model, name)
    return told.where(F.col(name)["fits"]).drop(name)
