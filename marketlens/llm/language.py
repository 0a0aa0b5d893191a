"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the three before it. All
models share sorted arrays of n-gram hashes, with one column of log probabilities per language,
so a text is scored for every language by the same binary searches. The language with the lowest
cross-entropy per letter wins; texts that even the winner finds much stranger than nearly all texts
kept aside for calibration are rejected, unless its parts are usual texts of different languages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import map_texts
from marketlens.sources.tables import read_table

ORDER = 4
TRAIN_CHARS = 600_000  # characters of text per language in the sample that a model learns from
DISCOUNT = 0.75
TRUSTED = 0.9            # share of the calibration texts, the least strange, that set the limit
SLACK = 2.0              # times the strangest of them that is still accepted
PART = 200               # characters of a strange text that are looked at on their own
MEDIAN_SQUARE = 0.455    # of a standard normal variable
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Sorted hash arrays per n-gram length, and what calibration found."""

    languages: list[str]
    letters: int                          # for the probability of an unseen letter
    grams: list[np.ndarray]               # per length: sorted hashes
    log_p: list[np.ndarray]               # per length: natural logs, one column per language
    contexts: list[np.ndarray]            # per length of context: sorted hashes
    log_backoff: list[np.ndarray]         # weight of the shorter context after each context
    usual: np.ndarray | None = None       # per language: median cross-entropy of calibration texts
    spread: tuple[float, float] = (1, 1)  # variance between texts, and per letter
    limit: float = np.inf                 # accepted excess, in standard deviations
    sharpness: float = 1.0                # of the score


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of a text as code points; anything between two words is one space (32)."""
    lowered = text.lower()
    words = lowered.split() if lowered.isalpha() else "".join([c if c.isalpha() else " " for c in lowered]).split()
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4") if words else np.zeros(0, "<u4")


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams of length 1 to ORDER that end at each position (short ones at the start).

    Each is a sum over its letters, so the hash of an n-gram without its first letter is that of
    the next shorter length at the same position, and without its last at the position before.
    """
    factors = np.random.default_rng(5).integers(1, 2 ** 63, ORDER, dtype=np.uint64) | np.uint64(1)
    wide, out = codes.astype(np.uint64) + np.uint64(1), []
    total = np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        total = total.copy()
        total[back:] += wide[:len(wide) - back] * factors[back]
        out.append(total)
    return out


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def observed_grams(texts: list[str]) -> list[tuple[np.ndarray, ...]]:
    """Per length: the distinct n-grams of the texts, each without its last and without its first letter, and counts."""
    hashes = [h for h in map(gram_hashes, map(letter_codes, texts)) if len(h[0]) >= ORDER]
    out = []
    for n in range(ORDER):
        nothing = np.zeros(0, np.uint64)
        keys, first, counts = np.unique(np.concatenate([nothing, *(h[n][n:] for h in hashes)]), return_index=True, return_counts=True)
        before, after = (np.concatenate([nothing, *parts])[first] if n else np.zeros(len(keys), np.uint64)
                         for parts in ((h[n - 1][n - 1:-1] for h in hashes), (h[n - 1][n:] for h in hashes)))
        out.append((keys, before, after, counts))
    return out


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """Count the n-grams of each language's texts and smooth them."""
    languages = sorted(samples)
    seen = {x: observed_grams(samples[x]) for x in languages}
    grams, contexts, suffix, context = [], [], [], []
    for n in range(ORDER):
        every, before, after = (np.concatenate([seen[x][n][i] for x in languages]) for i in range(3))
        keys, first = np.unique(every, return_index=True)
        grams.append(keys)
        contexts.append(np.unique(before))
        context.append(np.searchsorted(contexts[n], before[first]))
        suffix.append(np.searchsorted(grams[n - 1], after[first]) if n else None)

    counts = [np.zeros((len(g), len(languages))) for g in grams]
    for i, x in enumerate(languages):
        counts[-1][np.searchsorted(grams[-1], seen[x][-1][0]), i] = seen[x][-1][3]
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the letters seen before them
        for i in range(len(languages)):
            counts[n - 1][:, i] = np.bincount(suffix[n], counts[n][:, i] > 0, minlength=len(grams[n - 1]))
    letters = len(grams[0]) + 1
    log_p, log_backoff = [], []
    lower = np.full((1, len(languages)), 1 / letters)
    for n in range(ORDER):
        total, kinds = (np.stack([np.bincount(context[n], c, minlength=len(contexts[n])) for c in part.T], axis=1)
                        for part in (counts[n], counts[n] > 0))
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        shorter = lower[suffix[n]] if n else lower
        lower = np.maximum(counts[n] - DISCOUNT, 0) / np.maximum(total, 1)[context[n]] + backoff[context[n]] * shorter
        log_p.append(np.log(lower).astype(np.float32))
        log_backoff.append(np.log(backoff).astype(np.float32))
    return LanguageModel(languages, letters, grams, log_p, contexts, log_backoff)


def cross_entropies(model: LanguageModel, text: str | None) -> tuple[np.ndarray, int]:
    """Nats per letter under each language, and the number of letters and gaps scored."""
    codes = letter_codes(text or "")
    if not len(codes):
        return np.zeros(len(model.languages)), 0
    hashes = gram_hashes(codes)
    total = np.zeros(len(model.languages))
    rest = np.arange(ORDER - 1, len(codes)) if len(codes) >= ORDER else np.arange(1, len(codes))
    scored = len(rest)
    for n in range(ORDER - 1 if len(codes) >= ORDER else 0, -1, -1):
        at, found = find(model.grams[n], hashes[n][rest])
        total += model.log_p[n][at[found]].sum(axis=0, dtype=float)
        rest = rest[~found]
        if not len(rest):
            break
        at, found = find(model.contexts[n], hashes[n - 1][rest - 1] if n else np.zeros(len(rest), np.uint64))
        total += model.log_backoff[n][at[found]].sum(axis=0, dtype=float)
    return (len(rest) * np.log(model.letters) - total) / scored, scored


def excess(model: LanguageModel, entropy: np.ndarray, scored: int) -> float:
    """How much stranger than usual the best language finds a text, in standard deviations."""
    best = int(entropy.argmin())
    between, per_letter = model.spread
    return float((entropy[best] - model.usual[best]) / np.sqrt(between + per_letter / max(scored, 1)))


def is_strange(model: LanguageModel, text: str, entropy: np.ndarray, scored: int) -> bool:
    """Whether a text is in no language of the model, nor in a mixture of them."""
    if excess(model, entropy, scored) <= model.limit:
        return False
    text = " ".join(dict.fromkeys(text.split()))  # a word that fills a text says no more than once
    parts = [x for x in (cross_entropies(model, text[i:i + PART]) for i in range(0, len(text), PART)) if x[1]]
    letters = sum(n for _, n in parts)
    above = sum(n * (e[e.argmin()] - model.usual[e.argmin()]) for e, n in parts) / letters
    between, per_letter = model.spread
    return bool(above / np.sqrt(between + per_letter / letters) > model.limit)


def calibrate(model: LanguageModel, samples: dict[str, list[str]]) -> None:
    """Set the limit of rejection and the sharpness of scores on texts that training left out.

    The limit comes from medians and a quantile, which a few texts with a wrong label do not move.
    """
    found = [(i, *cross_entropies(model, text)) for i, x in enumerate(model.languages) for text in samples.get(x, [])]
    found = [x for x in found if x[2]]
    own = np.array([e[i] for i, e, _ in found])
    model.usual = np.array([np.median([e[i] for i, e, _ in found if i == k] or [np.median(own) if len(own) else 2.5])
                            for k in range(len(model.languages))])
    if not found:
        return
    off = (own - model.usual[[i for i, _, _ in found]]) ** 2 / MEDIAN_SQUARE
    lengths = np.array([n for _, _, n in found])
    long = lengths >= np.median(lengths)
    between = max(float(np.median(off[long])), 1e-4)
    model.spread = between, max(float(np.median(((off - between) * lengths)[~long])) if (~long).any() else 0.0, 1.0)
    strange = np.quantile([excess(model, e, n) for _, e, n in found], TRUSTED, method="lower")
    model.limit = SLACK * max(float(strange), 4.0)

    def loss(sharpness: float) -> float:
        return sum(-np.log(max(chances(e, n, sharpness)[i], 1e-9)) for i, e, n in found)

    model.sharpness = min((2.0 ** k for k in range(-3, 6)), key=loss)


def chances(entropy: np.ndarray, scored: int, sharpness: float) -> np.ndarray:
    """Probability of each language: more letters make the same difference per letter surer."""
    weight = np.exp(-(entropy - entropy.min()) * sharpness * np.sqrt(scored))
    return weight / weight.sum()


def excerpt_length(lengths: list[int], total: int) -> int:
    """The length to cut the longest texts to, so that all together have at most ``total`` characters."""
    for i, length in enumerate(sorted(lengths)):
        share = total // (len(lengths) - i)
        if length > share:
            return max(share, 1)
        total -= length
    return max(lengths)


def sample_texts(docs: DataFrame, train_chars: int) -> dict[str, list[str]]:
    """Up to ``train_chars`` characters of each value of ``lang``, in an order given by a hash.

    Every language with a text of two letters has one in the sample. Overlong texts are cut, only
    as far as the other texts of their language fill the sample.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}\P{L}*\p{L}"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 1) / 2 ** 53
    known = known.select("lang", "text", draw.alias("draw"), F.floor(-8 * F.log2(draw)).alias("level"))  # a level has a twelfth of what is left
    excerpts = [max(train_chars >> k, 1) for k in range(6)]
    sums = known.groupBy("lang", "level").agg(*[F.sum(F.least(F.length("text"), F.lit(x))).alias(f"n{x}_{k}") for k, x in enumerate(excerpts)])
    levels = defaultdict(list)
    for lang, level, *chars in sorted(sums.collect(), key=lambda r: -r["level"]):
        levels[lang].append((level, chars))
    if not levels:
        return {}

    excerpt, lowest = [], []
    for lang, rows in levels.items():
        k = max((k for k in range(len(excerpts)) if sum(chars[k] for _, chars in rows) >= train_chars), default=0)
        total = 0
        for level, chars in rows:
            total += chars[k]
            if total >= train_chars and k == len(excerpts) - 1:
                break  # with longer excerpts, all texts together have less than twice the characters
        excerpt += [F.lit(lang), F.lit(excerpts[k])]
        lowest += [F.lit(lang), F.lit(level)]
    length = F.create_map(*excerpt)[F.col("lang")]
    drawn = (known.filter(F.col("level") >= F.create_map(*lowest)[F.col("lang")])
             .select("lang", "draw", F.regexp_replace("text", r"^\P{L}+", "").substr(F.lit(1), length).alias("text")).orderBy("draw", "text"))
    texts, size = defaultdict(list), Counter()
    for row in drawn.toLocalIterator():
        if size[row["lang"]] < 2 * train_chars:  # many copies of a row have the same hash
            texts[row["lang"]].append(row["text"])
            size[row["lang"]] += len(row["text"])
    cuts = {lang: excerpt_length([len(x) for x in found], train_chars) for lang, found in texts.items()}
    return {lang: [x[:cuts[lang]] for x in found] for lang, found in texts.items()}


def fit_languages(docs: DataFrame, train_chars: int = TRAIN_CHARS) -> LanguageModel | None:
    """Learn a model per value of ``lang`` from ``doc_id, text, lang``.

    Learns from a bounded sample: ``train_chars`` characters per language, all there is of rarer
    ones. A tenth of its texts serves calibration alone, but none of a language's first four. Rows
    without text or language are not used; None if no row is left.
    """
    fit: dict[str, list[str]] = {}
    kept: dict[str, list[str]] = {}
    for lang, texts in sample_texts(docs, train_chars).items():
        texts = [x for x in texts if len(letter_codes(x)) >= ORDER]
        if texts:
            fit[lang], kept[lang] = [x for i, x in enumerate(texts) if i % 10 != 4], texts[4::10]
    if not fit:
        return None
    model = train(fit)
    calibrate(model, kept)
    return model


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

    Only the whole text is looked at. A text that is null or has no letter is ``und`` with score
    0 and rejected; without a model every text is.
    """
    # As plain arrays, which executors read without the library; bounded by the training sample.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)

    def start():
        model = LanguageModel(**shared.value) if shared.value else None

        def predict(texts: list) -> list:
            rows = []
            for text in texts:
                entropy, scored = cross_entropies(model, text) if model else (None, 0)
                if not scored:
                    rows.append((UNKNOWN, 0.0, None, True))
                    continue
                best = int(entropy.argmin())
                rows.append((model.languages[best], float(chances(entropy, scored, model.sharpness)[best]),
                             float(entropy[best]), is_strange(model, text, entropy, scored)))
            return list(zip(*rows))
        return predict

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("cross_entropy", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    return map_texts(docs, keep, fields, start)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document of a data folder."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    return identify(docs, fit_languages(docs.filter(~F.col("held_out"))), ["doc_id", "held_out"])
