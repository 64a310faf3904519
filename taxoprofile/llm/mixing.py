"""Sampling rates for documents, so that a corpus has a wanted mix of domains.

Documents belong to domains softly: a softmax classifier over their words, learned from labelled
documents, gives each document a chance for every domain.  The rates solve a least-squares problem:
expected tokens of each domain (rate times tokens times chance, summed) should equal the targets,
with no rate below 0.  Projected gradient descent solves it: every step is one aggregate over the corpus, and only the
domains' totals reach the driver.  Texts are read by built-in SQL functions alone.
"""

from __future__ import annotations

import functools
import logging
import operator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import bounded_sample, let

logger = logging.getLogger(__name__)

#: For each domain its bias and the weight of every trait.
Domains = dict[str, tuple[float, list[float]]]

#: Traits of a text: its words, dealt by hash to so many numbers (a power of 2), and one of so many levels of repetition.
WORDS = 4096
LEVELS = 6

#: The search for rates ends when so many steps have taken less than 2% off the squared error.
PATIENCE = 10


def _bytes_of(text: Column, part: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))


def traits(text: Column) -> Column:
    """Array of a text's traits: first its level of repetition, then one for each word, as blanks and line breaks part them.

    The level rises by 1 as the words per distinct word double.
    """
    hashes = F.transform(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), lambda word: F.hash(word))
    level = lambda h: F.least(F.floor(F.log2(F.size(h) / F.size(F.array_distinct(h)))), F.lit(LEVELS - 1)).cast("int")
    return let(hashes, lambda h: F.concat(F.array(level(h) + WORDS), F.transform(h, lambda x: x.bitwiseAND(WORDS - 1))))


def token_count(text: Column) -> Column:
    """Estimate of a text's tokens: one for each blank and line break, and one more."""
    return F.when(text == "", 0.0).otherwise(_bytes_of(text, " ") + _bytes_of(text, "\n") + 1.0)


def train_domains(labelled: DataFrame, max_documents: int = 20_000, max_traits: int = 20_000_000) -> Domains:
    """Bias and weights of every domain, learned from the words of labelled documents.

    ``labelled`` has ``doc_id``, ``text`` and ``domain``; rows with nulls are left out.  At most about
    ``max_documents`` are used, fewer where long texts have more than ``max_traits`` different traits
    in all, so that what reaches the driver fits it at any size of corpus.
    """
    rows = bounded_sample(labelled.filter("text is not null and domain is not null").select("doc_id", "text", "domain"), "doc_id", max_documents)
    found = cut_lineage(
        rows.select(F.xxhash64("doc_id", "text").alias("key"), "domain", traits(F.col("text")).alias("traits")).repartition("key")
        .select("key", "domain", F.explode("traits").alias("trait")).groupBy("key", "domain", "trait").agg(F.count("*").cast("int").alias("n"))
        .groupBy("key", "domain").agg(F.collect_list(F.struct("trait", "n")).alias("counts"), F.sum("n").alias("whole"))
        .select("key", "domain", F.col("counts.trait").cast("array<smallint>").alias("traits"),
                F.transform("counts", lambda c: (c["n"] / F.col("whole") + F.when(c["trait"] >= WORDS, 1).otherwise(0)).cast("float")).alias("values")))
    total = found.agg(F.sum(F.size("traits"))).first()[0] or 0
    if total > max_traits:
        found = found.filter(F.pmod("key", F.lit(1000)) < 1000 * max_traits // total)
    found = found.repartition(1).sortWithinPartitions("key", "domain").drop("key").toArrow()
    if not found.num_rows:
        return {}
    names, domains = np.unique(found["domain"].to_pylist(), return_inverse=True)
    lists = found["traits"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
    bias, weights = fit_softmax(offsets, np.asarray(lists.flatten()), np.asarray(found["values"].combine_chunks().flatten()), domains, len(names))
    bias, weights = bias - bias[0], weights - weights[0]  # only differences count, so the first domain needs no sums
    return {str(d): (float(b), w.round(4).tolist()) for d, b, w in zip(names, bias, weights, strict=True)}


def fit_softmax(offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, domains: np.ndarray, n_domains: int,
                steps: int = 200, batch: int = 500, rate: float = 0.5, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Biases and weights that maximise the likelihood of ``domains`` (0, 1, ...), by Adam over batches of texts.

    Text i has the traits ``columns[offsets[i]:offsets[i + 1]]`` with ``values`` of the same places.
    """
    size = WORDS + LEVELS
    params = np.zeros((n_domains, size + 1))
    slope_mean, square_mean = np.zeros_like(params), np.zeros_like(params)
    starts = range(0, len(domains), batch)
    for step in range(1, steps + 1):
        first = starts[step % len(starts)]
        last = min(first + batch, len(domains))
        part, n = slice(offsets[first], offsets[last]), last - first
        owner, traits_, shares = np.repeat(np.arange(n), np.diff(offsets[first:last + 1])), columns[part], values[part]
        scores = np.stack([np.bincount(owner, weights=shares * w[traits_], minlength=n) + w[-1] for w in params])
        errors = np.exp(scores - scores.max(axis=0))
        errors /= errors.sum(axis=0)
        errors[domains[first:last], np.arange(n)] -= 1
        slope = penalty * params
        slope += np.stack([np.append(np.bincount(traits_, weights=shares * e[owner], minlength=size), e.sum()) for e in errors]) / n
        slope_mean += 0.1 * (slope - slope_mean)
        square_mean += 0.01 * (slope * slope - square_mean)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        params -= pace * (slope_mean / (1 - 0.9**step)) / (np.sqrt(square_mean / (1 - 0.99**step)) + 1e-7)
    return params[:, -1], params[:, :-1]


def _scores(found: Column, model: Domains) -> Column:
    """Array with each domain's score: its bias, the weight of the level of repetition, and the mean weight of all traits."""
    def score(bias: float, weights: list[float]) -> Column:
        if not any(weights):
            return F.lit(bias)
        table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")  # one constant, not thousands
        return bias + F.get(table, F.get(found, F.lit(0))) + F.aggregate(found, F.lit(0.0), lambda total, trait: total + F.get(table, trait)) / F.size(found)
    return F.array(*(score(*m) for m in model.values()))


def _chances(scores: Column, n_domains: int) -> list[Column]:
    each = [F.get(scores, F.lit(i)) for i in range(n_domains)]
    return [1 / functools.reduce(operator.add, (F.exp(F.least(other - own, F.lit(500.0))) for other in each)) for own in each]


def domain_chances(found: Column, model: Domains) -> list[Column]:
    """Chance of each domain, in the model's order, from a text's traits."""
    return _chances(_scores(found, model), len(model))


def _memberships(docs: DataFrame, model: Domains, columns: list[str]) -> DataFrame:
    """The named columns of ``docs`` in ``row``, its tokens, and the chance of each domain in ``p0``, ``p1``, ..."""
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in columns)) if columns else F.lit(None)
    rows = docs.select(row.alias("row"), token_count(text).alias("n_tokens"), traits(text).alias("traits"))
    rows = rows.select("row", "n_tokens", _scores(F.col("traits"), model).alias("scores"))
    return rows.select("row", "n_tokens", *(c.alias(f"p{i}") for i, c in enumerate(_chances(F.col("scores"), len(model)))))


def fit_rates(docs: DataFrame, model: Domains, targets: dict[str, float], tolerance: float = 1e-3) -> list[list[float]]:
    """Find rates that give each domain its share of the corpus's tokens, as the gradient of every step.

    All rates begin at 1; a step lowers each by the gradient at the document's domain chances, but not
    below 0.  ``targets`` are scaled to sum to 1 over the domains that the model knows; domains without
    one get none.  The search ends when no domain is off by more than ``tolerance`` of all tokens, or
    when steps no longer help; domains that are still off are then logged as an error.
    """
    return _search(cut_lineage(_memberships(docs, model, []).drop("row")), list(model), targets, tolerance)


def _search(members: DataFrame, names: list[str], targets: dict[str, float], tolerance: float = 1e-3) -> list[list[float]]:
    wanted = [max(targets.get(d, 0.0), 0.0) for d in names]
    if sum(wanted) <= 0:
        return []
    chance = [F.col(f"p{i}") for i in range(len(names))]
    current = members.drop("row").withColumn("rate", F.lit(1.0))
    sums = lambda values: [x or 0.0 for x in current.agg(*map(F.sum, values)).first()]
    got = sums([F.col("n_tokens") * c for c in chance])
    total = sum(got)
    # A domain's tokens are the row sum of its moments with all domains: steps scaled by them never overshoot.
    # Hardly any text may belong to a domain; its target is out of reach, and no step should chase it.
    pace = [1 / own if own > tolerance * total else 0.0 for own in got]
    found: list[list[float]] = []
    errors: list[float] = []
    while True:
        off = [g - total * w / sum(wanted) for g, w in zip(got, wanted, strict=True)]
        errors.append(sum(p * o * o for p, o in zip(pace, off, strict=True)))
        missed = [i for i, o in enumerate(off) if abs(o) > tolerance * total]
        stalled = len(errors) > PATIENCE and errors[-1] > 0.98 * errors[-1 - PATIENCE]
        if stalled or not any(pace[i] for i in missed):
            if missed:
                logger.error("No rates found that give these domains their share of tokens: %s",
                             ", ".join(f"{names[i]} {got[i] / total:.4f} (wanted {wanted[i] / sum(wanted):.4f})" for i in missed))
            return found
        found.append([p * o for p, o in zip(pace, off, strict=True)])
        current = current.withColumn("rate", _lowered(F.col("rate"), [F.lit(g) for g in found[-1]], chance))
        if len(found) % 20 == 0:
            current = cut_lineage(current)
        got = sums([F.col("rate") * F.col("n_tokens") * c for c in chance])


def _lowered(rate: Column, gradient: list[Column], chance: list[Column]) -> Column:
    return F.greatest(F.lit(0.0), rate - functools.reduce(operator.add, (g * c for g, c in zip(gradient, chance, strict=True))))


def with_rates(docs: DataFrame, model: Domains, gradients: list[list[float]]) -> DataFrame:
    """The documents with a column ``mix`` (domain, n_tokens, rate), which replaces one of that name.

    A rate says how many times a document is to be used on average; ``domain`` is the likeliest one.
    Null and empty texts have no tokens.  Without a model all rates are 1 and domains null.
    """
    columns = [c for c in docs.columns if c != "mix"]
    return _rated(_memberships(docs, model, columns), list(model), gradients).select(*(F.col("row")[c].alias(c) for c in columns), "mix")


def document_mix(docs: DataFrame, model: Domains, targets: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``mix`` of every document, as ``with_rates`` gives them, with each text read only once."""
    members = cut_lineage(_memberships(docs, model, ["doc_id"]))
    return _rated(members, list(model), _search(members, list(model), targets)).select("row.doc_id", "mix")


def _rated(members: DataFrame, names: list[str], gradients: list[list[float]]) -> DataFrame:
    chance = [F.col(f"p{i}") for i in range(len(names))]
    best = functools.reduce(F.greatest, chance) if names else None
    domain = F.coalesce(*(F.when(c == best, name) for c, name in zip(chance, names, strict=True))) if names else F.lit(None).cast("string")
    steps = F.array(*(F.array(*map(F.lit, g)) for g in gradients))
    rate = F.aggregate(steps, F.lit(1.0), lambda r, g: _lowered(r, [F.get(g, F.lit(i)) for i in range(len(names))], chance)) if gradients else F.lit(1.0)
    mix = F.struct(domain.alias("domain"), F.col("n_tokens").cast("long").alias("n_tokens"), rate.alias("rate"))
    return members.select("row", mix.alias("mix"))
