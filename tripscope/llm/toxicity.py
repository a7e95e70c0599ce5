"""Toxicity scores that see through disguised words.

Disguised words (leetspeak, letters spaced out, letters repeated) are treated
as the output of a noisy channel.  Each gets a lattice of the letters that its
characters can stand for, and Viterbi decoding under a character trigram model
of the whole corpus restores the likeliest spelling.  A document's score comes
from the log-odds of its words, restored ones included, learned from labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, blocks, map_blocks, per_document, span_hash
from tripscope.llm.labelled import fold, labelled_sample

#: Letters that a character can stand for, beside itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probabilities of the channel: a letter as itself, disguised, and repeated once more.
AS_IS, DISGUISED, REPEATED = -0.05, -1.5, -1.0
#: Labelled documents used for learning words, at most, of each class.
SAMPLE_PER_CLASS = 10_000
#: Words kept in the lexicon, at most; those with the strongest evidence.
LEXICON = 2_000
#: Letters decoded at once; longer runs are decoded in windows that overlap by half.
MOST_LETTERS = 40

# Symbols of the language model: 0 is the edge of a word, 1 to 26 are a to z, 27 is any other letter.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = 27
_LETTER = _SYMBOL > 0
_MASK = np.zeros(256, bool)
_MASK[[ord(c) for c in DISGUISES]] = True
_JOINER = np.zeros(256, bool)
_JOINER[[ord(c) for c in ".-_*"]] = True


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter trigrams over the whole corpus, summed per task before the shuffle."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28 ** 3, np.int64)
        for block in blocks(batches):
            s = _SYMBOL[block.data]
            total += np.bincount(s[:-2] * 784 + s[1:-1] * 28 + s[2:], minlength=28 ** 3) if len(s) > 2 else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["gram", "n"])
    rows = docs.select("text").mapInArrow(task, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(28 ** 3)
    for r in rows:
        counts[r.gram] = r.n
    return counts.reshape(28, 28, 28)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a symbol after the two before it; rare contexts lean on the pair counts."""
    pairs = counts.sum(0) + 0.5
    pairs /= pairs.sum(1, keepdims=True)
    mixed = counts + 20 * pairs[None]
    return np.log(mixed / mixed.sum(2, keepdims=True))


def restore(tokens: list[str], model: np.ndarray) -> list[str]:
    """The likeliest plain spelling of each disguised token, all tokens decoded at once.

    Characters that can't stand for a letter are dropped.  A state is the pair
    of letters written last; a character writes one of its letters or, where it
    repeats the character before, nothing.  In a token with spaces a new word
    may begin before any character.
    """
    kept = [[c for c in t.lower() if "a" <= c <= "z" or c in DISGUISES][:MOST_LETTERS] for t in tokens]
    order = sorted(range(len(tokens)), key=lambda i: -len(kept[i]))
    restored = [""] * len(tokens)
    for first in range(0, len(order), 1_000):
        part = order[first:first + 1_000]
        length = len(kept[part[0]])
        score = np.full((len(part), 28, 28), -np.inf, np.float32)
        score[:, 0, 0] = 0
        back = np.zeros((length, len(part), 28, 28), np.int16)
        for k in range(length):
            live = [j for j, i in enumerate(part) if len(kept[i]) > k]
            new = np.full((len(live), 28, 28), -np.inf, np.float32)
            emit = np.full((len(live), 28), -np.inf, np.float32)
            skip = np.full(len(live), -np.inf, np.float32)
            for row, j in enumerate(live):
                c = kept[part[j]][k]
                if c.isalpha():
                    emit[row, ord(c) - 96] = AS_IS
                for d in DISGUISES.get(c, ""):
                    emit[row, ord(d) - 96] = DISGUISED
                if k and kept[part[j]][k - 1] == c:
                    skip[row] = REPEATED
            old = score[live]
            parted = np.array([k > 0 and " " in tokens[part[j]] for j in live])
            ended = old + model[:, :, 0].astype(np.float32)
            ended[:, :, 0] = -np.inf
            ended[~parted] = -np.inf
            last = ended.argmax(1)
            ended = ended.max(1)
            for c in np.flatnonzero(np.isfinite(emit).any(0)):
                ways = old + model[:, :, c].astype(np.float32)
                best = ways.argmax(1)
                new[:, :, c] = np.take_along_axis(ways, best[:, None], 1)[:, 0] + emit[:, c, None]
                back[k, live, :, c] = best
                # After a break the state is the edge and the letter; 28 and more stand for the whole state before.
                ways = ended + model[:, 0, c].astype(np.float32)
                b = ways.argmax(1)
                fresh = ways.max(1) + emit[:, c]
                better = np.flatnonzero(fresh > new[:, 0, c])
                new[better, 0, c] = fresh[better]
                back[k, np.array(live)[better], 0, c] = 28 + last[better, b[better]] * 28 + b[better]
            stay = old + skip[:, None, None]
            kept_back = back[k, live]
            kept_back[stay > new] = -1
            back[k, live] = kept_back
            score[live] = np.maximum(new, stay)
        score += model[:, :, 0].astype(np.float32)
        ends = score.reshape(len(part), -1).argmax(1)
        for j, i in enumerate(part):
            a, b = divmod(int(ends[j]), 28)
            letters = []
            for k in range(len(kept[i]) - 1, -1, -1):
                before = int(back[k, j, a, b])
                if before >= 28:
                    letters += [chr(96 + b), " "]
                    a, b = divmod(before - 28, 28)
                elif before >= 0:
                    letters.append(chr(96 + b))
                    a, b = before, a
            restored[i] = "".join(reversed(letters))
    return restored


def readings(token: str, spaced: bool) -> list[str]:
    """What to decode for a token: itself, and if its letters are spaced out also with breaks between words.

    A long one is cut into overlapping windows; a line break marks where.
    """
    letters = [c for c in token.lower() if "a" <= c <= "z" or c in DISGUISES]
    if len(letters) > MOST_LETTERS:
        letters = [c for k, c in enumerate(letters) if k < 3 or letters[k - 3:k] != [c] * 3]
    if len(letters) <= MOST_LETTERS:
        return ["".join(letters)] + [" ".join(letters)] * spaced
    step = MOST_LETTERS // 2
    return ["\n" * (k > 0) + " ".join(letters[k:k + MOST_LETTERS]) + "\n" * (k + MOST_LETTERS < len(letters))
            for k in range(0, len(letters) - step, step)]


def restored_words(tokens: list[str], model: np.ndarray) -> list[list[str]]:
    """The words in each reading, without those that the edge of a window may have cut."""
    return [words.split(" ")[t.startswith("\n"):-1 if t.endswith("\n") else None] for t, words in zip(tokens, restore(tokens, model))]


def _plain_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of letters, lower case, and how many precede each document."""
    letter = np.concatenate([[False], _LETTER[block.data], [False]])
    edge = np.diff(letter.astype(np.int8))
    starts = np.union1d(np.flatnonzero(edge == 1), [c for c in block.offsets[1:-1] if letter[c] and letter[c + 1]]).astype(np.int64)
    ends = np.union1d(np.flatnonzero(edge == -1), [c for c in block.offsets[1:-1] if letter[c] and letter[c + 1]]).astype(np.int64)
    return span_hash(block.prefix_hash(lower=True), starts, ends), np.searchsorted(starts, block.offsets)


def _disguised(block: Block) -> tuple[list[str], np.ndarray]:
    """The tokens that may hide a word, and their documents."""
    data = block.data
    starts, ends, before = block.words()
    if not len(starts):
        return [], np.zeros(0, np.int64)
    doc = np.repeat(np.arange(block.n_docs), np.diff(before))
    letter = _LETTER[data] & (data < 128)
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    letters, masks = sums(letter), sums(_MASK[data])
    joined = np.zeros(len(data), bool)  # a letter on its own between two joiners or edges
    joined[1:-1] = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    triple = np.zeros(len(data), bool)
    triple[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    # Marks at the end of a word are punctuation.
    solid = _LETTER[data] | ((data >= 48) & (data <= 57))
    core = np.maximum(starts, np.maximum.accumulate(np.where(solid, np.arange(1, len(data) + 1), 0))[ends - 1])
    size = core - starts
    n_letters = letters[core] - letters[starts]
    other = size - n_letters
    n_masks = masks[core] - masks[starts]
    single = sums(joined)
    joiners = sums(_JOINER[data])
    inner = n_letters >= 2
    spaced = (size >= 5) & (single[core] - single[starts] >= n_letters - 2) & (joiners[core] - joiners[starts] + n_masks == other) & (other >= n_letters - 1)
    hidden = inner & (((n_masks > 0) & (n_masks == other)) | (sums(triple)[core] - sums(triple)[starts] > 0) | spaced)
    at = np.flatnonzero(hidden)
    tokens, owners = [], []

    def add(token: bytes, spaced: bool, owner: int) -> None:
        found = readings(token.decode("utf-8", "ignore"), spaced)
        tokens.extend(found)
        owners.extend([owner] * len(found))

    for k in at:
        add(data[starts[k]:core[k]].tobytes(), bool(spaced[k]), doc[k])
    # Three or more one-letter words in a row are words spaced out.
    lone = np.concatenate([[False], (size == 1) & (letter[starts] | _MASK[data[starts]]), [False]])
    run = np.diff(lone.astype(np.int8))
    for s, e in zip(np.flatnonzero(run == 1), np.flatnonzero(run == -1)):
        if e - s >= 3:
            for d in np.unique(doc[s:e]):
                own = np.arange(s, e)[doc[s:e] == d]
                if len(own) >= 3:
                    add(data[starts[own]].tobytes(), True, d)
    return tokens, np.array(owners, np.int64)


def _restored_words(block: Block, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the restored words and their documents."""
    tokens, owners = _disguised(block)
    if not tokens:
        return np.zeros(0, np.uint64), owners
    distinct = sorted(set(tokens))
    found = restored_words(distinct, model)
    plain = [w.encode() for words in found for w in words]
    ends = np.cumsum([len(w) for w in plain], dtype=np.int64)
    words = Block(block.rows, np.frombuffer(b"".join(plain), np.uint8), np.concatenate([[0], ends]))
    each = np.split(span_hash(words.prefix_hash(lower=True), words.offsets[:-1], words.offsets[1:]), np.cumsum([len(w) for w in found])[:-1])
    hashes = dict(zip(distinct, each))
    return np.concatenate([hashes[t] for t in tokens]), np.repeat(owners, [len(hashes[t]) for t in tokens])


@dataclass
class ToxicityModel:
    """Character model, lexicon (sorted word hashes with log-odds), and the log-odds of a text without such words."""

    letters: np.ndarray
    words: np.ndarray
    odds: np.ndarray
    constant: float = -3.0

    def hits(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Document and lexicon position of every lexicon word found, in the text or restored."""
        plain, before = _plain_words(block)
        hidden, owners = _restored_words(block, self.letters)
        doc = np.concatenate([np.repeat(np.arange(block.n_docs), np.diff(before)), owners])
        hashes = np.concatenate([plain, hidden])
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        return doc[found], at[found]

    def log_odds(self, block: Block) -> np.ndarray:
        """Log-odds of each document; a word counts once."""
        if not len(self.words):
            return np.full(block.n_docs, self.constant)
        doc, word = np.unique(np.stack(self.hits(block)), axis=1)
        return self.constant + np.bincount(doc, self.odds[word], block.n_docs)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, learn: F.Column) -> ToxicityModel:
    """The character model comes from all texts, the lexicon from a bounded labelled sample."""
    letters = language_model(trigram_counts(docs))
    sample = labelled_sample(docs, labels, "toxic", learn, SAMPLE_PER_CLASS)

    def words(block: Block) -> dict:
        plain, before = _plain_words(block)
        hidden, owners = _restored_words(block, letters)
        doc = np.concatenate([np.repeat(np.arange(block.n_docs), np.diff(before)), owners])
        pairs = np.unique(np.stack([doc.astype(np.uint64), np.concatenate([plain, hidden])]), axis=1)
        toxic = block.column("label")[pairs[0].astype(np.int64)]
        found, inverse = np.unique(pairs[1], return_inverse=True)
        return {"word": found.view(np.int64), "toxic": np.bincount(inverse, toxic).astype(np.int64), "clean": np.bincount(inverse, 1 - toxic).astype(np.int64)}

    counted = map_blocks(sample, words, "word long, toxic long, clean long", ("label", "text")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0))
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (clean + 0.2))
    # Words that are clearly over-represented in toxic documents, by a two-proportion test.
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    surprise = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    strong = (counted.where("toxic >= 3").withColumns({"odds": odds, "surprise": surprise}).where("surprise > 4.5 and odds > 1.5")
              .orderBy(F.desc("surprise"), "word").limit(LEXICON).collect())
    hashes = np.sort(np.array([r.word for r in strong], np.int64).view(np.uint64))
    model = ToxicityModel(letters, hashes, np.ones(len(hashes)))
    if not len(hashes):
        return model

    def hits(block: Block) -> dict:
        doc, word = model.hits(block)
        pairs = np.unique(np.stack([doc, word]), axis=1)
        own = np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, block.n_docs)))
        return {"label": block.column("label"), "words": [",".join(map(str, w)) for w in own]}

    rows = map_blocks(sample, hits, "label int, words string", ("label", "text")).groupBy("label", "words").count().collect()
    rows.sort(key=lambda r: (r.words, r.label))
    model.odds, model.constant = fit_word_odds([[int(w) for w in r.words.split(",") if w] for r in rows],
                                               np.array([r.label for r in rows], float), np.array([r["count"] for r in rows], float), len(hashes))
    return model


def fit_word_odds(texts: list[list[int]], labels: np.ndarray, times: np.ndarray, n_words: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of words, never negative and with an L1 penalty.

    The penalty leaves weight only on words that say something of their own,
    not on those that happen to stand beside them in copied texts.
    """
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    word = np.array([w for t in texts for w in t], np.int64)
    weight = np.minimum(times, 3.0)  # many equal texts count little more than one
    for label in (0, 1):
        weight[labels == label] /= max(1.0, weight[labels == label].sum())
    odds, constant, speed = np.ones(n_words), -2.0, np.zeros(n_words)
    for _ in range(1_500):
        score = constant + np.bincount(doc, odds[word], len(texts))
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        slope = np.bincount(word, error[doc], n_words)
        speed = 0.9 * speed + slope
        odds = np.clip(odds - 0.5 * speed - 0.5 * 1e-3, 0, 8)
        constant -= 0.5 * float(error.sum())
    return odds, constant


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: probability that a text is toxic; empty and null texts score as texts without toxic words."""
    def scores(block: Block) -> dict:
        odds = np.clip(model.log_odds(block), -30, 30)
        return {"doc_id": block.column("doc_id"), "score": 1 / (1 + np.exp(-odds))}
    return map_blocks(docs, scores, "doc_id long, score double")


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; one fold in five is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold(5) != 0)
    return score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
