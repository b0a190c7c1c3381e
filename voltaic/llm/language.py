"""Language of documents: text likelihood, declared language and host priors in one posterior."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.labelled import labelled_sample
from voltaic.llm.tables import staged
from voltaic.llm.texts import TRIGRAMS, map_slices, text_slices, trigram_hashes

#: Neighbouring n-grams overlap and words repeat, so each counts as this much independent evidence.
TEMPER = 0.1
#: Documents that the level above a host or suffix counts for.
PRIOR_WEIGHT = 10.0
#: A text's mean log likelihood varies as if it had no more n-grams than this.
MOST_GRAMS = 300
#: How much further below the usual likelihood a text may lie than 99 in 100 sampled texts do.
TOLERANCE = 1.5
#: Parts that the rows of each host are dealt into.
HOST_PARTS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each text n-gram in each language.

    ``usual`` is the median of the mean log likelihood that texts of each
    language reach, and ``allowed`` how far below it a text may lie, for a
    text of one n-gram; longer ones vary less.
    """

    languages: list[str]
    grams: np.ndarray
    usual: np.ndarray
    allowed: float


def fit_languages(docs: DataFrame, max_texts: int = 2_500, min_texts: int = 5) -> LanguageModel:
    """N-gram frequencies by declared language, from about ``max_texts`` documents of each.

    ``docs`` has ``doc_id``, ``text`` and ``declared``. Languages are counted
    over all documents, and rare ones are learned from all of theirs; those that
    fewer than ``min_texts`` declare are unknown to the model.
    """
    declared = docs.where("declared != ''").groupBy("declared").agg(F.count_distinct("doc_id").alias("texts")).where(F.col("texts") >= min_texts)
    declared = staged(declared)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("texts") < max_texts << 20
    labels = docs.select("doc_id", "declared").join(F.broadcast(declared), "declared").where(drawn)
    # The draw bounds the sample; twice its expected size leaves none of it out.
    sample = staged(labelled_sample(docs, labels, "declared", F.lit(True), 2 * max_texts * max(declared.count(), 1)))
    found = sample.groupBy("label").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts)
    languages = sorted(r["label"] for r in found.collect())

    def count(batches):
        for part in text_slices(batches, "text"):
            grams, owner = trigram_hashes(pc.utf8_lower(part.column("text")))
            known = pc.index_in(part.column("label"), pa.array(languages, pa.string()))
            language = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)[owner]
            keys, counts = np.unique((language * TRIGRAMS + grams)[language >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

    table = sample.select("text", "label").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * TRIGRAMS)
    counts[table["key"]] = table["n"]
    counts = counts.reshape(len(languages), TRIGRAMS) + 0.1
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts.sum(axis=1)))

    def likelihood(batches):
        counts, totals = shared.value
        for part in text_slices(batches, "text"):
            grams, owner = trigram_hashes(pc.utf8_lower(part.column("text")))
            language = pc.fill_null(pc.index_in(part.column("label"), pa.array(languages, pa.string())), -1).to_numpy(zero_copy_only=False)
            inside = language[owner] >= 0
            grams, owner = grams[inside].astype(np.int64), owner[inside]
            # Each text is judged by what the others of its language hold.
            _, place, own = np.unique(owner * TRIGRAMS + grams, return_inverse=True, return_counts=True)
            n = np.bincount(owner, minlength=part.num_rows)
            logs = np.log((counts[language[owner], grams] - own[place]) / (totals[language[owner]] - n[owner]))
            some = np.flatnonzero(n)
            mean = np.bincount(owner, logs, minlength=part.num_rows)[some] / n[some]
            yield pa.RecordBatch.from_arrays([pa.array(language[some], pa.int32()), pa.array(n[some], pa.int64()), pa.array(mean, pa.float64())], ["language", "n", "mean"])

    reached = sample.select("text", "label").mapInArrow(likelihood, "language int, n bigint, mean double").toPandas()
    usual = reached.groupby("language")["mean"].median().reindex(range(len(languages)), fill_value=0.0).to_numpy()
    below = (usual[reached["language"]] - reached["mean"]) / np.sqrt(1 / reached["n"] + 1 / MOST_GRAMS) if len(reached) else np.zeros(1)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32), usual, TOLERANCE * float(np.quantile(below, 0.99)))


def text_evidence(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log likelihood of each whole text in each language, and the likeliest (null without n-grams)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, languages = part.num_rows, shared.value.languages
        grams, owner = trigram_hashes(pc.utf8_lower(pc.fill_null(part.column("text"), "")))
        logs = np.array([np.bincount(owner, g[grams], minlength=rows) for g in shared.value.grams]).reshape(len(languages), rows).T * TEMPER
        found = np.bincount(owner, minlength=rows)
        empty = found == 0
        best = pa.array(logs.argmax(axis=1) if languages else np.zeros(rows, int), pa.int32(), mask=empty | (not languages))
        evidence = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(languages), pa.int32()), pa.array(logs.ravel(), pa.float64()))
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "declared", "host")), evidence, best, pa.array(found, pa.int64())], ["doc_id", "declared", "host", "evidence", "best", "grams"])

    return docs.mapInArrow(map_slices(judge, "text"), "doc_id bigint, declared string, host string, evidence array<double>, best int, grams bigint")


def counts_by_language(counted: DataFrame, key: str, languages: int) -> DataFrame:
    """Texts in each language as an array ``counts``, for each value of ``key``; unjudged texts count for none."""
    summed = counted.groupBy(key, "best").agg(F.sum("n").alias("n"))
    held = F.map_from_entries(F.filter(F.collect_list(F.struct("best", "n")), lambda x: x["best"].isNotNull()))
    # A key has one entry for each language at most.
    return summed.groupBy(key).agg(held.alias("held")).select(
        key, F.transform(F.sequence(F.lit(0), F.lit(languages - 1)), lambda k: F.coalesce(F.col("held")[k], F.lit(0)).cast("double")).alias("counts")
    )


def smoothed(counts: Column, above: Column) -> Column:
    """Shares of the counts, with those of the level above as ``PRIOR_WEIGHT`` more texts."""
    total = F.aggregate(counts, F.lit(PRIOR_WEIGHT), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda n, share: (n + PRIOR_WEIGHT * share) / total)


def identify_language(
    docs: DataFrame, model: LanguageModel | None = None, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang", host_col: str = "source"
) -> DataFrame:
    """``language``, its posterior ``confidence`` and whether the text is ``typical`` of it, for each row of ``docs``.

    The confidence only weighs the known languages against each other. Text in
    an unknown language, or in none, isn't typical: its n-grams are far less
    likely than those of sampled texts in the language found.

    The prior of a host is its share of each language among all its texts,
    smoothed towards that of its address suffix (what follows the last dot),
    which is smoothed towards all documents. How far a declared language is
    believed comes from how often texts in each language declare it. Both are
    counted over all rows.

    ``language`` is null where a text has no three bytes to judge and where the
    model knows no language; ``confidence`` is then 0 and ``typical`` false. Null hosts share one
    prior; null or unknown declarations count as a value of their own. Other
    columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
        F.lower(F.substring_index(F.col(declared_col), "-", 1)).alias("declared"), F.coalesce(F.lower(host_col), F.lit("")).alias("host"),
    )
    model = model or fit_languages(rows)
    if not (count := len(model.languages)):
        return rows.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("typical"))
    judged = staged(text_evidence(rows, model))

    # Hosts: counts by language, then smoothed shares from the top down.
    by_host = staged(judged.groupBy("host", "best").agg(F.count("*").alias("n")).withColumn("suffix", F.regexp_extract("host", r"\.([^.]*)$", 1)))
    everywhere = np.ones(count)
    for r in by_host.where("best is not null").groupBy("best").agg(F.sum("n").alias("n")).collect():
        everywhere[r["best"]] += r["n"]
    top = F.array(*map(F.lit, (everywhere / everywhere.sum()).tolist()))
    suffixes = counts_by_language(by_host, "suffix", count).select("suffix", smoothed(F.col("counts"), top).alias("above"))
    hosts = counts_by_language(by_host, "host", count).join(by_host.select("host", "suffix").distinct(), "host").join(suffixes, "suffix")
    priors = hosts.select("host", F.transform(smoothed(F.col("counts"), F.col("above")), lambda share: F.log(share)).alias("prior"))

    # Declarations: how often each is made for texts of each language.
    codes = F.create_map(*[F.lit(x) for k, name in enumerate(model.languages) for x in (name, k)])
    judged = judged.withColumn("code", F.coalesce(codes[F.coalesce("declared", F.lit(""))], F.lit(count)))
    made = np.ones((count + 1, count))
    for r in judged.where("best is not null").groupBy("code", "best").count().collect():
        made[r["code"], r["best"]] += r["count"]
    rows = [(k, row) for k, row in enumerate(np.log(made / made.sum(axis=0)).tolist())]
    belief = docs.sparkSession.createDataFrame(rows, "code int, belief array<double>")

    # One host may hold much of all rows, so each host's rows are dealt into parts that each get its prior.
    dealt = judged.withColumn("part", F.pmod(F.xxhash64("doc_id", "grams"), F.lit(HOST_PARTS)).cast("int"))
    in_parts = priors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    odds = F.zip_with(F.zip_with("evidence", "prior", lambda a, b: a + b), "belief", lambda a, b: a + b)
    # The table of beliefs has a row for each language of the model.
    fused = dealt.join(in_parts, ["host", "part"]).join(F.broadcast(belief), "code").withColumn("odds", odds).withColumn("most", F.array_max("odds"))
    names = F.array(*map(F.lit, model.languages))
    certain = 1 / F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("most")))
    known = F.col("best").isNotNull()
    chosen, grams = F.array_position("odds", F.col("most")).cast("int") - 1, F.greatest("grams", F.lit(1))
    below = F.array(*map(F.lit, model.usual.tolist()))[chosen] - F.col("evidence")[chosen] / (TEMPER * grams)
    return fused.select(
        "doc_id",
        F.when(known, names[F.array_position("odds", F.col("most")).cast("int") - 1]).alias("language"),
        F.when(known, certain).otherwise(0.0).alias("confidence"),
        F.when(known, below <= model.allowed * F.sqrt(1 / grams + 1 / MOST_GRAMS)).otherwise(False).alias("typical"),
    )
