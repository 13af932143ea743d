"""URL filtering with allow and block rules, falling back to boosted trees on lexical features.

Only built-in DataFrame operations are used, so no Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.rows import ascii_lower
from matchlake.llm.trees import fit_trees
from matchlake.operators.lookups import join_lookups
from matchlake.operators.reuse import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

_LETTER_SHARE_SQL = "(1 - length(replace(url, letter, '')) / greatest(length(url), 1))"
LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_labels": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "hyphens": "regexp_count(url, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "entropy": f"round(aggregate(transform(array_distinct(split(url, '')), letter -> {_LETTER_SHARE_SQL}),"
    " 0D, (bits, share) -> bits - share * log2(share)), 9)",
}
SUFFIX_FEATURES = ["suffix_urls", "suffix_hosts", "suffix_block_rate"]


def _parse_urls(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Parse ``url`` (null becomes empty) into ``host``, ``path`` and ``suffix``, the host's last label."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    parsed = df.select(
        *passthrough_cols,
        url.alias("url"),
        host,
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return parsed.withColumn("suffix", F.substring_index("host", ".", -1))


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``. Block wins ties."""
    match_exprs = []
    for rule, verdict in sorted(
        rules.items(), key=lambda item: (-len(item[0]), item[1] != BLOCK)
    ):
        host, slash, path = rule.partition("/")
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        result = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        match_exprs.append(
            F.when(in_domain & F.col("path").startswith(slash + path), result)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def labelled_by_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each ``url`` that matches a rule, with ``label`` 1 for block and 0 for allow."""
    is_blocked = _match_longest_rule(rules)["verdict"] == BLOCK
    return (
        _parse_urls(pages).select("url", is_blocked.cast("int").alias("label")).dropna()
    )


def _compute_suffix_stats(urls: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Compute each suffix's URL and host counts, and the smoothed block rate of its labelled URLs."""
    counts = F.count("*").alias("suffix_urls"), F.count_distinct("host").alias(
        "suffix_hosts"
    )
    block_rates = labelled_urls.groupBy("suffix").agg(
        F.expr("(sum(label) + 1) / (count(*) + 2) AS suffix_block_rate")
    )
    return materialize(
        urls.groupBy("suffix").agg(*counts).join(block_rates, "suffix", "full")
    )


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    defaults = {"suffix_urls": 0, "suffix_hosts": 0, "suffix_block_rate": 0.5}
    joined = join_lookups(urls, ["url"], {"suffix": suffix_stats}).fillna(defaults)
    return joined.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in LEXICAL_FEATURES.items())
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    labels: DataFrame,
    max_examples: int = 200_000,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains by
    path prefix, and the longest match wins. An unmatched URL is blocked if the model's
    ``block_score`` exceeds 0.5. The model is trained on up to ``max_examples`` distinct rows of
    ``labels`` (``url``, and ``label`` 1 for block or 0 for allow), sampled by hash; the suffix
    statistics use all rows. Without labels, only the rules can block a URL.

    A URL that is null or lacks ``://`` has an empty host and path, and is classified by the model.
    Labels other than 0 and 1 are ignored. Duplicate rows are preserved, as are input columns not
    overwritten by an output column. Empty input produces empty output.
    """
    output_cols = ["host", "path", "rule", "verdict", "block_score"]
    urls = _parse_urls(pages.drop(*output_cols), F.struct("*").alias("row"))
    labelled_urls = materialize(
        _parse_urls(
            labels.filter("label IN (0, 1)").select("url", "label").distinct(), "label"
        )
    )
    suffix_stats = _compute_suffix_stats(_parse_urls(pages), labelled_urls)
    sampled = labelled_urls.orderBy(F.xxhash64("url", "label")).limit(max_examples)
    features = [*LEXICAL_FEATURES, *SUFFIX_FEATURES]
    examples = materialize(
        _with_features(sampled, suffix_stats).select("label", *features)
    )
    model = fit_trees(examples, features)
    release_materialized(labelled_urls, examples)

    scored = _with_features(urls, suffix_stats).withColumns(
        {"fit": _match_longest_rule(rules), "block_score": model.probability()}
    )
    verdict = (
        f"ifnull(fit.verdict, if(block_score > 0.5, '{BLOCK}', '{ALLOW}')) AS verdict"
    )
    return scored.selectExpr(
        "row.*", "host", "path", "fit.rule AS rule", verdict, "block_score"
    )
