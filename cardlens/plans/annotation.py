"""Annotation jobs: sampling cards for labelling, building requests, resolving model answers,
parsing and repairing labels, and comparing runs. The model that answers is outside Spark; these
jobs produce request tables and consume response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import token_count, unicode_strip
from cardlens.operators import panel as P
from cardlens.operators.sampling import quantile_strata, take_per_stratum
from cardlens.session import fresh_folder
from cardlens.sources import schemas, tables

# The six category labels an annotation may carry.
ALLOWED_LABELS = ["Starter", "Handtrap", "Extender", "Board Breaker", "Garnet", "None"]
# Short forms that answers use for a label.
LABEL_ALIASES = {"Board": "Board Breaker"}
# Labelling models in fallback order; the local model comes last.
MODEL_ORDER = ["hosted-alpha", "hosted-beta", "hosted-gamma", "local-small"]
RUNS = [1, 2, 3]
SEED = 42
LABEL_TEMPLATE = "Assign one category to the card below.\n\nCard text: {text}"
CATEGORY_MARKER = r"(?U)Category:\s*(\w+)"


# ---------------------------------------------------------------- sampling

def release_age_population(panel: DataFrame) -> DataFrame:
    """Cards of the latest pull with their release age (greatest non-null months since release)."""
    latest = P.in_times(panel, P.latest_times(panel, 1))
    return latest.groupBy("id", "time_pulled").agg(F.max("tcg_months_since_rel").alias("value"))


def stratified_sample(panel: DataFrame, q: int, frac: float | None = None, n: int | None = None,
                      seed: int = SEED) -> DataFrame:
    strata = quantile_strata(release_age_population(panel), "value", q, scope="time_pulled")
    picked = take_per_stratum(strata, "id", ["stratum"], frac=frac, n=n, seed=seed)
    return picked.select("id", "value", "stratum")


def stratified_label_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten percent of cards, rounded half to even, from each of ten release-age strata."""
    return stratified_sample(tables.price_panel(spark, root), q=10, frac=0.1)


def ranking_sample(spark: SparkSession, root: str) -> DataFrame:
    """Fifty cards from each of twenty release-age strata."""
    return stratified_sample(tables.price_panel(spark, root), q=20, n=50)


def latest_card_text(panel: DataFrame) -> DataFrame:
    """Per card: the least non-null description of its rows at the greatest pull."""
    latest = P.in_times(panel, P.latest_times(panel, 1))
    return latest.groupBy("id").agg(F.min("desc").alias("text"))


def build_requests(items: DataFrame, texts: DataFrame, template: str, runs=RUNS) -> DataFrame:
    """One request per item and run: the template with ``{text}`` replaced verbatim."""
    j = items.join(texts, on="id", how="left").withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    j = j.withColumn("run", F.explode(F.array(*[F.lit(r) for r in runs])))
    return j.select(
        F.md5(F.concat(F.col("id").cast("string"), F.lit(":"), F.col("run").cast("string"))).alias("request_id"),
        F.col("id").alias("item_id"), F.col("run").cast("int").alias("run"),
        F.replace(F.lit(template), F.lit("{text}"), F.col("text")).alias("prompt"))


def annotation_requests(spark: SparkSession, root: str, template: str = LABEL_TEMPLATE) -> DataFrame:
    """Labelling requests for the sampled cards, one per run."""
    panel = tables.price_panel(spark, root)
    items = stratified_sample(panel, q=10, frac=0.1).select("id")
    return build_requests(items, latest_card_text(panel), template)


# ---------------------------------------------------------------- responses and labels

def model_rank(model: F.Column, order=MODEL_ORDER) -> F.Column:
    """Position in the fallback order; unknown models after all known ones."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), model)
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))


def resolve(responses: DataFrame, order=MODEL_ORDER) -> DataFrame:
    """Per (item, run) of step 0: the usable answer (non-empty, with a line feed) of the first
    model in fallback order; unknown models by name; ties by least response."""
    r = responses.where((F.col("step") == 0) & F.col("response").isNotNull() &
                        (F.col("response") != "") & F.col("response").contains("\n"))
    best = F.min(F.struct(model_rank(F.col("model"), order).alias("rank"), "model", "response"))
    g = r.groupBy("item_id", "run").agg(best.alias("b"))
    return g.select("item_id", "run", "b.model", "b.response")


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The first usable labelling answer per card and run in model fallback order."""
    return resolve(tables.model_responses(spark, root))


def split_answer(answers: DataFrame) -> DataFrame:
    """Line 1 without ``Category:`` is the category; later lines without ``Justification:``,
    each stripped and joined by one space, are the justification."""
    lines = F.split(F.col("response"), "\n")
    category = unicode_strip(F.replace(F.get(lines, 0), F.lit("Category:"), F.lit("")))
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    pieces = F.transform(rest, lambda l: unicode_strip(F.replace(l, F.lit("Justification:"), F.lit(""))))
    justification = unicode_strip(F.array_join(pieces, " "))
    return answers.select("*", category.alias("category"), justification.alias("justification"))


def extract_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw category and justification of each chosen labelling answer."""
    out = split_answer(resolve(tables.model_responses(spark, root)))
    return out.select("item_id", "run", "model", "category", "justification")


def repaired_label(category: F.Column, justification: F.Column, allowed=ALLOWED_LABELS,
                   aliases=LABEL_ALIASES) -> F.Column:
    """A label stated after ``Category:`` in the category, else in the justification, else the
    category; aliases expanded; anything outside ``allowed`` becomes the text None."""
    marked = F.coalesce(F.nullif(F.regexp_extract(category, CATEGORY_MARKER, 1), F.lit("")),
                        F.nullif(F.regexp_extract(justification, CATEGORY_MARKER, 1), F.lit("")),
                        category)
    expanded = marked
    for short, full in aliases.items():
        expanded = F.when(expanded == short, F.lit(full)).otherwise(expanded)
    return F.when(expanded.isNull(), F.lit(None).cast("string")).when(
        expanded.isin(*allowed), expanded).otherwise(F.lit("None"))


def repair_labels_of(log: DataFrame) -> DataFrame:
    return log.withColumn("label", repaired_label(F.col("category"), F.col("justification")))


def repair_labels(spark: SparkSession, root: str) -> DataFrame:
    """Repaired label of every annotation log row."""
    return repair_labels_of(tables.label_log(spark, root)).select("card_id", "run", "model", "category", "label")


def invalid_labels_of(log: DataFrame, allowed=ALLOWED_LABELS) -> DataFrame:
    return log.where(~F.coalesce(F.col("category").isin(*allowed), F.lit(False)))


def invalid_labels(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows whose raw label is not one of the six labels, nulls included."""
    return invalid_labels_of(tables.label_log(spark, root))


def label_shares_of(labelled: DataFrame) -> DataFrame:
    """Count and percentage (half-even, 2 places) per non-null label.

    The grouped table has one row per label, so its total is a tiny aggregate."""
    counts = labelled.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    # repaired labels are one of six values, so this window sees at most six rows
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("label", "count", F.bround(F.lit(100.0) * F.col("count") / total, 2).alias("percent"))


def label_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of annotation rows per repaired label."""
    return label_shares_of(repair_labels_of(tables.label_log(spark, root)))


def pivot_runs_of(labelled: DataFrame, runs=RUNS) -> DataFrame:
    """One row per card: least non-null label and justification of each run."""
    kept = labelled.where(F.col("card_id").isNotNull() & F.col("run").isNotNull())
    aggs = []
    for r in runs:
        aggs += [F.min(F.when(F.col("run") == r, F.col("label"))).alias(f"category_{r}"),
                 F.min(F.when(F.col("run") == r, F.col("justification"))).alias(f"justification_{r}")]
    return kept.groupBy("card_id").agg(*aggs)


def pivot_runs(spark: SparkSession, root: str) -> DataFrame:
    """Repaired label and justification of runs one to three per annotated card."""
    return pivot_runs_of(repair_labels_of(tables.label_log(spark, root)))


def run_agreement_of(labelled: DataFrame, runs=(1, 2)) -> DataFrame:
    """Per card with a row in the compared runs: distinct non-null labels and whether it is one."""
    kept = labelled.where(F.col("run").isin(*runs))
    g = kept.groupBy("card_id").agg(F.count_distinct("label").alias("labels"))
    return g.select("card_id", "labels", (F.col("labels") == 1).alias("agree"))


def run_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the two lowest annotation runs agree on each card's repaired label."""
    return run_agreement_of(repair_labels_of(tables.label_log(spark, root)))


# ---------------------------------------------------------------- the labelling job

LOG_COLUMNS = ["item_id", "run", "model", "raw_category", "category", "justification"]
LOG_SCHEMA = ("item_id BIGINT, run INT, model STRING, raw_category STRING, category STRING, "
              "justification STRING")


def labelled_responses(responses: DataFrame) -> DataFrame:
    """Resolve, split and repair: one log row per (item, run) with a usable answer."""
    parsed = split_answer(resolve(responses))
    return parsed.select(
        "item_id", "run", "model", F.col("category").alias("raw_category"),
        repaired_label(F.col("category"), F.col("justification")).alias("category"), "justification")


def _written(spark: SparkSession, path: str) -> DataFrame:
    """All rows ever written to the log at ``path``; none when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:  # a missing folder is the first run
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], f"{LOG_SCHEMA}, version INT")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The annotation log at ``path``: of every (item, run) the rows written last."""
    last = F.max("version").over(Window.partitionBy("item_id", "run"))
    return _written(spark, path).withColumn("_last", last).where("version = _last").select(*LOG_COLUMNS)


def upsert_log(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Replace the log's rows for every (item, run) in ``rows`` and append the rest.

    Only ``rows`` are written, as the next version; the files of earlier versions stay as they are, so
    the cost of an update does not depend on the length of the log."""
    version = (_written(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    (rows.select(*LOG_COLUMNS).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(path))
    return read_log(spark, path)


def repaired_rows(log: DataFrame) -> DataFrame:
    """Log rows whose raw label needed repair."""
    return log.where(~F.col("raw_category").eqNullSafe(F.col("category")))


def label_responses_to_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Labelling job: parsed and repaired answers upserted into the annotation log in ``target``, or
    into a new one without a target; each run adds its repair report to the table beside it."""
    folder = target or fresh_folder(spark, "annotation_log")
    rows = labelled_responses(tables.model_responses(spark, root))
    log = upsert_log(spark, f"{folder}/log", rows)
    (repaired_rows(log).withColumn("reported_at", F.current_timestamp())
     .write.mode("append").parquet(f"{folder}/repairs"))
    return log


def updated_log(log: DataFrame, answers: DataFrame, panel: DataFrame) -> DataFrame:
    """The annotation log with newly labelled answers: they replace its rows of the same card and run,
    and all others stay. The card's name and text are those of its latest pull."""
    texts = (panel.groupBy(F.col("id").alias("card_id"), "time_pulled").agg(F.min("name").alias("card_name"), F.min("desc").alias("card_text"))
             .groupBy("card_id").agg(F.max_by(F.struct("card_name", "card_text"), "time_pulled").alias("t")))
    new = (answers.select(F.col("item_id").alias("card_id"), "run", "model", F.col("raw_category").alias("category"), "justification")
           .join(texts, "card_id", "left").select("*", "t.*"))
    kept = log.join(new.select("card_id", "run"), ["card_id", "run"], "left_anti")
    return kept.select(*log.columns).union(new.select(*log.columns))


def label_log_update(spark: SparkSession, root: str) -> DataFrame:
    """The existing annotation log continued with all new answers, written as the log's next version."""
    out = fresh_folder(spark, "label_log")
    updated_log(tables.label_log(spark, root), labelled_responses(tables.model_responses(spark, root)),
                tables.price_panel(spark, root)).write.parquet(out)
    return spark.read.schema(schemas.LABEL_LOG).parquet(out)


# ---------------------------------------------------------------- breakdown chains

def breakdowns(responses: DataFrame) -> DataFrame:
    """Per item: answered chain steps and the answers joined in step order by a blank line.

    An item's list holds one entry per chain step, so it is bounded by the chain length."""
    r = responses.where((F.col("step") >= 1) & F.col("response").isNotNull() & (F.col("response") != ""))
    per_step = r.groupBy("item_id", "step").agg(F.min("response").alias("answer"))
    g = per_step.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.array_sort(F.collect_list(F.struct("step", "answer"))).alias("_a"))
    return g.select("item_id", "steps", F.array_join(F.transform("_a", lambda x: x["answer"]), "\n\n").alias("breakdown"))


def item_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Each item's breakdown text from its ordered chain answers."""
    return breakdowns(tables.model_responses(spark, root))


def chain_prompts(prompts: DataFrame, chain: str) -> DataFrame:
    """Non-blank prompts of one chain, renumbered 1.. in step order."""
    p = prompts.where((F.col("chain") == chain) & (unicode_strip(F.col("prompt")) != ""))
    g = p.groupBy("chain").agg(F.array_sort(F.collect_list(F.struct("step", "prompt"))).alias("_p"))
    return g.select("chain", F.posexplode("_p").alias("_i", "_s")).select(
        "chain", (F.col("_i") + 1).cast("int").alias("step"), F.col("_s.prompt").alias("prompt"))


def chain_requests_of(items: DataFrame, texts: DataFrame, prompts: DataFrame, answers: DataFrame,
                      chain: str = "utility") -> DataFrame:
    """For every item, a request for the next unanswered step of ``chain``: the step's prompt,
    the card text and the item's earlier answers in order. Items that finished the chain get none.

    The chain's prompts are a handful of rows, so they are broadcast."""
    steps = chain_prompts(prompts, chain)
    answered = answers.where((F.col("step") >= 1) & F.col("response").isNotNull() & (F.col("response") != ""))
    per_step = answered.groupBy("item_id", "step").agg(F.min("response").alias("answer"))
    # earlier answers count only as an unbroken run from step 1
    done = per_step.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("step", "answer"))).alias("_a"))
    done = done.withColumn("_run", F.filter("_a", lambda x, i: x["step"] == i + 1))
    base = items.join(texts, on="id", how="left").withColumnRenamed("id", "item_id")
    j = base.join(done, on="item_id", how="left")
    j = j.withColumn("step", (F.coalesce(F.size("_run"), F.lit(0)) + 1).cast("int"))
    j = j.join(F.broadcast(steps), on="step", how="inner")
    earlier = F.transform(F.coalesce(F.col("_run"), F.array().cast("array<struct<step:int,answer:string>>")),
                          lambda x: F.concat(F.lit("Answer "), x["step"].cast("string"), F.lit(": "), x["answer"]))
    answers = F.array_join(earlier, "\n\n")
    text = F.coalesce(F.col("text"), F.lit(""))
    # a prompt with a {text} placeholder gets the card text and earlier answers in its place;
    # otherwise they follow the prompt
    filled = F.replace(F.col("prompt"), F.lit("{text}"), F.concat_ws("\n\n", text, F.nullif(answers, F.lit(""))))
    appended = F.concat_ws("\n\n", F.col("prompt"), F.concat(F.lit("Card text: "), text), F.nullif(answers, F.lit("")))
    body = F.when(F.col("prompt").contains("{text}"), filled).otherwise(appended)
    return j.select(
        F.md5(F.concat_ws(":", F.col("item_id").cast("string"), F.lit(chain), F.col("step").cast("string"))).alias("request_id"),
        "item_id", F.lit(chain).alias("chain"), "step", body.alias("prompt"))


def chain_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for the next step of the breakdown chain of every ranking-sample card."""
    panel = tables.price_panel(spark, root)
    items = stratified_sample(panel, q=20, n=50).select("id")
    return chain_requests_of(items, latest_card_text(panel), tables.prompt_chain(spark, root),
                             tables.model_responses(spark, root))


# ---------------------------------------------------------------- token budget

def judged_texts(pairs: DataFrame) -> DataFrame:
    """Distinct (item, breakdown) pairs shown to the judge."""
    a = pairs.select(F.col("item1").alias("item"), F.col("breakdown1").alias("text"))
    b = pairs.select(F.col("item2").alias("item"), F.col("breakdown2").alias("text"))
    return a.unionByName(b).distinct()


def token_profile_of(texts: DataFrame) -> DataFrame:
    t = texts.select(token_count("text").alias("tokens"))
    return t.agg(F.count(F.lit(1)).alias("n"), F.avg("tokens").alias("mean"), F.stddev_samp("tokens").alias("std"),
                 F.percentile(F.col("tokens"), F.lit(0.5)).alias("median"),
                 F.min("tokens").alias("min"), F.max("tokens").alias("max"))


def token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Regex-token length profile of the breakdown texts shown to the judge."""
    return token_profile_of(judged_texts(tables.pair_judgments(spark, root)))


def estimate_cost_of(pairs: DataFrame, out_tokens: int = 20, in_rate: float = 0.25,
                     out_rate: float = 1.50) -> DataFrame:
    """Token totals and price of sending every comparison, rates per million tokens."""
    t = pairs.select((token_count("breakdown1") + token_count("breakdown2")).alias("tokens"))
    s = t.agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("input_tokens"))
    s = s.withColumn("output_tokens", (F.col("requests") * F.lit(out_tokens)).cast("long"))
    return s.select("requests", "input_tokens", "output_tokens",
                    (F.col("input_tokens") / F.lit(1e6) * F.lit(in_rate)
                     + F.col("output_tokens") / F.lit(1e6) * F.lit(out_rate)).alias("cost"))


def estimate_cost(spark: SparkSession, root: str) -> DataFrame:
    """Estimated token totals and price of judging every comparison."""
    return estimate_cost_of(tables.pair_judgments(spark, root))

