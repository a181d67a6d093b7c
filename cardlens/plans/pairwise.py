"""Pairwise ranking jobs: normalised decisions, Bradley-Terry strengths, score margins,
transitivity of majority preferences, comparison-pair generation and a preference dataset."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import seeded_order_key, unicode_strip
from cardlens.operators.ranking import hex_bucket, ordered_row_number
from cardlens.plans.annotation import breakdowns, stratified_sample
from cardlens.session import checkpointed, fresh_folder, work_dir
from cardlens.sources import tables

SEED = 42
PAIRS_PER_ITEM = 20
NEWTON_MAX_ITEMS = 4096  # MLlib's normal-equation solver takes at most this many features


# ---------------------------------------------------------------- decisions

def normalise_decisions(pairs: DataFrame) -> DataFrame:
    """Winner and loser ids of valid decisions (``text1`` or ``text2`` after trimming, any case);
    both null for null, Tie and anything else. Repeats are kept."""
    d = F.lower(unicode_strip(F.col("decision")))
    return pairs.select(
        "*",
        F.when(d == "text1", F.col("item1")).when(d == "text2", F.col("item2")).alias("winner"),
        F.when(d == "text1", F.col("item2")).when(d == "text2", F.col("item1")).alias("loser"))


def collect_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every judged comparison as a winner and loser id."""
    return normalise_decisions(tables.pair_judgments(spark, root)).select(
        "item1", "item2", "decision", "winner", "loser")


JUDGE_TEMPLATE = ("Which card is stronger? Answer Text1 or Text2.\n\nText1: {text1}\n\nText2: {text2}")
# A judge's answer names the preferred text as Text1 or Text2, in any case and spacing.
DECISION_PATTERN = r"(?i)\btext\s*([12])\b"


def judge_requests(pairs: DataFrame, template: str = JUDGE_TEMPLATE) -> DataFrame:
    """One judge request per pair: both breakdowns put into ``template`` and a request id hashed
    from the two item ids."""
    # the template is cut at its marks first, so a breakdown that holds such a mark stays as it is
    breakdown = {"{text1}": F.coalesce("breakdown1", F.lit("")), "{text2}": F.coalesce("breakdown2", F.lit(""))}
    prompt = F.concat(*(breakdown.get(x, F.lit(x)) for x in re.split(r"(\{text[12]\})", template)))
    return pairs.select(
        F.md5(F.concat_ws(":", F.col("item1").cast("string"), F.col("item2").cast("string"))).alias("request_id"),
        "item1", "item2", "breakdown1", "breakdown2", prompt.alias("prompt"))


def decisions_from_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """A decision per request: ``Text1`` or ``Text2`` as the judge's answer first names it, null
    without an answer or a recognisable choice. ``responses`` holds (request_id, response)."""
    picked = F.regexp_extract(F.col("response"), DECISION_PATTERN, 1)
    answers = responses.groupBy("request_id").agg(F.min("response").alias("response"))
    j = requests.join(answers, on="request_id", how="left")
    return j.select("item1", "item2", "breakdown1", "breakdown2",
                    F.when(picked != "", F.concat(F.lit("Text"), picked)).alias("decision"))


# ---------------------------------------------------------------- Bradley-Terry

def _difference_vector(size: int):
    """Sparse e_i - e_j (or e_i alone when j is null), the design row of one comparison."""
    from pyspark.ml.linalg import SparseVector, VectorUDT

    def build(i, j):
        if j is None:
            return SparseVector(size, [i], [1.0])
        if i < j:
            return SparseVector(size, [i, j], [1.0, -1.0])
        return SparseVector(size, [j, i], [-1.0, 1.0])

    return F.udf(build, VectorUDT())


def bradley_terry(decisions: DataFrame, prior: float = 1.0, max_iter: int = 1000,
                  tol: float = 1e-12) -> DataFrame:
    """Item strengths maximising the Bradley-Terry likelihood with ``prior`` wins and losses of
    every item against a fixed item of strength 1, as centred log scores.

    With theta = ln p, P(i beats j) = sigmoid(theta_i - theta_j), so the maximum-likelihood
    strengths are the coefficients of a logistic regression without intercept on rows
    e_winner - e_loser (label 1, weighted by the number of such decisions) plus, per item, e_i
    with label 1 and with label 0 (the prior games against the fixed item, theta = 0). MLlib fits
    it by Newton steps (IRLS) for up to 4,096 items and by L-BFGS beyond: one distributed aggregate
    per iteration over the compressed comparison rows, with the coefficient vector (one entry per
    item) as the only state. Scores are read back by scoring the prior rows on the executors."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    spark = decisions.sparkSession
    work_dir(spark)
    valid = decisions.where(F.col("winner").isNotNull()).select("winner", "loser")
    wins = valid.groupBy(F.col("winner").alias("item")).agg(F.count(F.lit(1)).alias("wins"))
    losses = valid.groupBy(F.col("loser").alias("item")).agg(F.count(F.lit(1)).alias("losses"))
    items = wins.join(losses, on="item", how="full").select(
        "item", F.coalesce("wins", F.lit(0)).alias("wins"), F.coalesce("losses", F.lit(0)).alias("losses"))
    keyed = items.withColumn("_order", F.md5(F.col("item").cast("string")))
    numbered = ordered_row_number(keyed, [F.col("_order"), F.col("item")], hex_bucket("_order"), name="_k")
    numbered = numbered.select("item", "wins", "losses", (F.col("_k") - 1).alias("idx")).checkpoint()
    m = numbered.count()
    if m == 0:
        return numbered.select(F.col("item").alias("item_id"), F.lit(0.0).alias("score"),
                               F.col("wins").cast("long").alias("wins"), F.col("losses").cast("long").alias("losses"),
                               (F.col("wins") + F.col("losses")).cast("long").alias("comparisons"))
    vec = _difference_vector(m)
    # an item judged against itself adds a constant to the likelihood, so it leaves the design
    # (it still counts as a win and a loss above)
    counts = (valid.where(F.col("winner") != F.col("loser"))
              .groupBy("winner", "loser").agg(F.count(F.lit(1)).cast("double").alias("w")))
    wi = numbered.select(F.col("item").alias("winner"), F.col("idx").alias("i"))
    lj = numbered.select(F.col("item").alias("loser"), F.col("idx").alias("j"))
    games = counts.join(wi, on="winner").join(lj, on="loser").select(
        vec("i", "j").alias("features"), F.lit(1.0).alias("label"), "w")
    prior_rows = numbered.select(vec("idx", F.lit(None).cast("long")).alias("features"),
                                 F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"),
                                 F.lit(float(prior)).alias("w"))
    design = games.unionByName(prior_rows).checkpoint()
    probe = numbered.select("item", "wins", "losses", vec("idx", F.lit(None).cast("long")).alias("features"))
    if m <= NEWTON_MAX_ITEMS:
        # Newton steps (IRLS) converge quadratically; each is one distributed pass plus an
        # m x m solve on the driver, so it is used while m stays small.
        from pyspark.ml.regression import GeneralizedLinearRegression
        glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol="label",
                                          weightCol="w", fitIntercept=False, regParam=0.0, maxIter=100,
                                          tol=1e-14, linkPredictionCol="eta")
        theta = glr.fit(design).transform(probe).select("item", "wins", "losses", F.col("eta").alias("theta"))
    else:
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", fitIntercept=False,
                                regParam=0.0, standardization=False, maxIter=max_iter, tol=tol, family="binomial")
        theta = lr.fit(design).transform(probe).select(
            "item", "wins", "losses", vector_to_array("rawPrediction")[1].alias("theta"))
    theta = theta.checkpoint()
    mean_theta = theta.agg(F.avg("theta")).first()[0]
    return theta.select(
        F.col("item").alias("item_id"), (F.col("theta") - F.lit(mean_theta)).alias("score"),
        F.col("wins").cast("long").alias("wins"), F.col("losses").cast("long").alias("losses"),
        (F.col("wins") + F.col("losses")).cast("long").alias("comparisons"))


def bradley_terry_scores(spark: SparkSession, root: str) -> DataFrame:
    """Centred log Bradley-Terry strengths of the judged items, written as a score table."""
    scores = bradley_terry(normalise_decisions(tables.pair_judgments(spark, root)))
    out = fresh_folder(spark, "bt_scores")
    scores.write.parquet(out)
    return spark.read.parquet(out)


def attach_margins(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Both items' scores on every pair and ``margin = item_B_score - item_A_score``."""
    sa = scores.select(F.col("item_id").alias("item1"), F.col("score").alias("item_A_score"))
    sb = scores.select(F.col("item_id").alias("item2"), F.col("score").alias("item_B_score"))
    j = pairs.join(sa, on="item1", how="left").join(sb, on="item2", how="left")
    return j.select("item1", "item2", "breakdown1", "breakdown2", "decision", "item_A_score", "item_B_score",
                    (F.col("item_B_score") - F.col("item_A_score")).alias("margin"))


def scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs = tables.pair_judgments(spark, root)
    return attach_margins(pairs, bradley_terry(normalise_decisions(pairs)))


def pair_margins(spark: SparkSession, root: str) -> DataFrame:
    """Every judged pair with both items' Bradley-Terry scores and their margin, written as a table."""
    out = fresh_folder(spark, "scored_pairs")
    scored_pairs(spark, root).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- transitivity

def majority_edges(decisions: DataFrame) -> DataFrame:
    """Per unordered pair (a < b) with unequal valid wins: ``a_wins`` true when a has more."""
    valid = decisions.where(F.col("winner").isNotNull())
    a, b = F.least("winner", "loser"), F.greatest("winner", "loser")
    g = valid.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count_if(F.col("winner") == a).alias("wa"), F.count_if(F.col("winner") == b).alias("wb"))
    return g.where(F.col("wa") != F.col("wb")).select("a", "b", (F.col("wa") > F.col("wb")).alias("a_wins"))


def transitivity_of(edges: DataFrame) -> DataFrame:
    """Share of triples with all three majority edges that form no cycle.

    Triangles are listed by orienting every edge from its lower-degree end (ties by id) and pairing
    out-neighbours only; under that orientation no item has more than sqrt(2E) out-neighbours, so
    the pairs an item emits stay bounded even when one item is compared very often."""
    edges = checkpointed(edges)
    und = edges.select("a", "b")
    deg = (und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    e = und.join(da, on="a").join(db, on="b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"))
    o1 = oriented.select("u", F.col("w").alias("x"))
    o2 = oriented.select("u", F.col("w").alias("y"))
    wedges = o1.join(o2, on="u").where(F.col("x") < F.col("y"))
    closing = und.select(F.col("a").alias("x"), F.col("b").alias("y"))
    tri = wedges.join(closing, on=["x", "y"], how="left_semi")
    # sort each triangle's three ids, then read the three majority directions
    ids = F.array_sort(F.array("u", "x", "y"))
    t = tri.select(ids[0].alias("p"), ids[1].alias("q"), ids[2].alias("r"))
    dirs = edges.select("a", "b", "a_wins")
    t = (t.join(dirs.select(F.col("a").alias("p"), F.col("b").alias("q"), F.col("a_wins").alias("pq")), on=["p", "q"])
         .join(dirs.select(F.col("a").alias("q"), F.col("b").alias("r"), F.col("a_wins").alias("qr")), on=["q", "r"])
         .join(dirs.select(F.col("a").alias("p"), F.col("b").alias("r"), F.col("a_wins").alias("pr")), on=["p", "r"]))
    cycle = (F.col("pq") == F.col("qr")) & (F.col("pr") != F.col("pq"))
    s = t.agg(F.count(F.lit(1)).alias("triples"), F.count_if(~cycle).alias("transitive"))
    return s.select("triples", "transitive",
                    F.when(F.col("triples") > 0, F.col("transitive") / F.col("triples")).alias("transitivity"))


def comparison_transitivity(spark: SparkSession, root: str) -> DataFrame:
    """Share of fully compared triples whose majority preferences have no cycle."""
    return transitivity_of(majority_edges(normalise_decisions(tables.pair_judgments(spark, root))))


# ---------------------------------------------------------------- pairs and training rows

def ring_pairs(items: DataFrame, key: str = "id", per_item: int = PAIRS_PER_ITEM, seed: int = SEED) -> DataFrame:
    """Connected comparison pairs: items numbered in seeded hash order on a ring, each paired with
    the next ``per_item / 2`` items; for ``n <= per_item + 1`` every pair. No self or repeated pair,
    and every item is in ``min(per_item, n - 1)`` pairs (one fewer for one item when that is odd)."""
    keyed = items.select(key).distinct().withColumn("_order", seeded_order_key(seed, key))
    numbered = ordered_row_number(keyed, [F.col("_order"), F.col(key)], hex_bucket("_order"), name="_k")
    numbered = numbered.select(key, (F.col("_k") - 1).alias("i")).checkpoint()
    n = numbered.count()
    if n < 2:
        return numbered.select(F.col(key).alias("item1"), F.col(key).alias("item2")).where(F.lit(False))
    reach = min(per_item, n - 1)
    half = reach // 2 if reach < n - 1 else n // 2
    steps = numbered.select(key, "i", F.explode(F.sequence(F.lit(1), F.lit(half))).alias("d"))
    steps = steps.withColumn("j", F.pmod(F.col("i") + F.col("d"), F.lit(n)))
    if reach % 2 == 1 and reach < n - 1:
        # odd degree: pair the first half of the ring with the second half
        extra = numbered.where(F.col("i") < n // 2).select(key, "i", F.lit(0).alias("d"),
                                                            F.pmod(F.col("i") + F.lit(n // 2), F.lit(n)).alias("j"))
        steps = steps.unionByName(extra)
    other = numbered.select(F.col(key).alias("_other"), F.col("i").alias("j"))
    j = steps.join(other, on="j")
    return j.select(F.least(key, "_other").alias("item1"), F.greatest(key, "_other").alias("item2")).distinct()


def generate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Comparison pairs for the ranking sample, twenty per item, with their breakdowns."""
    work_dir(spark)
    items = stratified_sample(tables.price_panel(spark, root), q=20, n=50).select("id")
    pairs = ring_pairs(items)
    bd = breakdowns(tables.model_responses(spark, root)).select("item_id", "breakdown")
    b1 = bd.select(F.col("item_id").alias("item1"), F.col("breakdown").alias("breakdown1"))
    b2 = bd.select(F.col("item_id").alias("item2"), F.col("breakdown").alias("breakdown2"))
    return pairs.join(b1, on="item1", how="left").join(b2, on="item2", how="left").select(
        "item1", "item2", "breakdown1", "breakdown2")


def pair_judge_requests(spark: SparkSession, root: str) -> DataFrame:
    """Judge requests for the generated comparison pairs of the ranking sample."""
    return judge_requests(generate_pairs(spark, root))


def split_by_hash(df: DataFrame, order_key: F.Column, shares=(("test", 0.1), ("eval", 0.1)),
                  rest: str = "train", tiebreak=()) -> DataFrame:
    """Order rows by a hex hash key; the first round-half-even(share * n) rows go to each named
    split in turn, the others to ``rest``. Numbered with bucket offsets, never in one task."""
    keyed = df.withColumn("_order", order_key)
    n = keyed.count()
    ranked = ordered_row_number(keyed, [F.col("_order"), *[F.col(c) for c in tiebreak]], hex_bucket("_order"),
                                name="_pos")
    split = None
    upto = 0
    for name, share in shares:
        upto += int(round_half_even(share * n))
        cond = F.col("_pos") <= upto
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    split = split.otherwise(F.lit(rest)) if split is not None else F.lit(rest)
    return ranked.withColumn("split", split).drop("_order", "_pos")


def round_half_even(x: float) -> int:
    return int(round(x))


def preference_rows(scored: DataFrame, seed: int = SEED) -> DataFrame:
    """Training rows (text1, text2, margin) with a seeded train, eval and test split."""
    rows = scored.where(F.col("margin").isNotNull()).select(
        "item1", "item2", F.col("breakdown1").alias("text1"), F.col("breakdown2").alias("text2"), "margin")
    key = seeded_order_key(seed, "item1", "item2")
    return split_by_hash(rows, key, tiebreak=("text1", "text2", "margin")).select(
        "item1", "item2", "text1", "text2", "margin", "split")


def preference_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Reward-model training rows with their score margin and split."""
    return preference_rows(scored_pairs(spark, root))
