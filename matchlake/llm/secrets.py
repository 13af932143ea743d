"""Secret detection and redaction using regex rules and formats inferred from known credentials."""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.automata import CHAR_TO_CLASS, Automaton
from matchlake.llm.batches import map_texts
from matchlake.operators.keys import top_n_per_key


class SecretRule(NamedTuple):
    """A regex whose last group (or full match) is a secret if at least ``min_length`` long."""

    pattern: str
    min_length: int


class Finding(NamedTuple):
    """A secret's span, with its credential-vs-ordinary log-likelihood ratio in ``bits``.

    ``match_start`` is the start of the full match, which for an assignment includes the name.
    """

    kind: str
    start: int
    end: int
    bits: float | None
    match_start: int


# (kind, secret start, secret value, start of the full match)
_Match = tuple[str, int, str, int]

# Rule order breaks ties between findings with the same start offset.
SECRET_RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]+", 20),
    "hex": SecretRule(r"[0-9a-f]{24,}", 24),
}

# The kind assigned to automaton findings, and the rule that selects candidates for scoring.
FORMAT_KIND = "format"
_CANDIDATE_RULE = SecretRule(r"[A-Za-z0-9+/_-]{20,}={0,2}", 20)

# The label for non-credentials, and the heuristic that recognizes unlabelled ones: words (including
# camel case) and numbers joined by separators, as in paths and identifiers.
ORDINARY_LABEL = "ordinary"
_WORD_RUN_PATTERN = re.compile(
    r"(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++|[0-9]++)?(?:[+/_=-]|$))++"
)

# Minimum log2 likelihood ratio (credential format vs. ordinary text) to report a candidate.
MIN_BITS = 24.0

# Fallback log2 probability for a character whose class is unseen in the ordinary-text model.
_UNSEEN_BITS = -12.0

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)
_EXAMPLES_TYPE = pa.list_(pa.struct({"label": pa.string(), "value": pa.string()}))


def _find_matches(texts: pa.Array) -> list[list[_Match]]:
    """Return each text's rule matches and candidates, sorted by secret start, then rule order."""
    matches_by_row = [[] for _ in range(len(texts))]
    for kind, rule in (SECRET_RULES | {FORMAT_KIND: _CANDIDATE_RULE}).items():
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(value := match[pattern.groups]) >= rule.min_length:
                    matches_by_row[row].append(
                        (kind, match.start(pattern.groups), value, match.start())
                    )
    return [sorted(matches, key=lambda match: match[1]) for matches in matches_by_row]


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    unmasked_segments, covered_end = [], 0
    for finding in findings:
        if finding.start >= covered_end:
            unmasked_segments.append(text[covered_end : finding.start])
        covered_end = max(covered_end, finding.end)
    return mask.join([*unmasked_segments, text[covered_end:]])


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Extract training examples, labelling rule matches by kind and word sequences as ordinary."""

    def label_matches(matches: list[_Match]) -> list[tuple[str, str]]:
        rule_examples = [
            (kind, value) for kind, _, value, _ in matches if kind != FORMAT_KIND
        ]
        return rule_examples + [
            (ORDINARY_LABEL, value)
            for _, _, value, _ in matches
            if _WORD_RUN_PATTERN.fullmatch(value)
        ]

    def extract_examples(texts: pa.Array) -> pa.Array:
        return pa.array(map(label_matches, _find_matches(texts)), _EXAMPLES_TYPE)

    return docs.select(
        F.inline(
            map_texts(extract_examples, "array<struct<label: string, value: string>>")
        )
    )


class SecretScanner(NamedTuple):
    """Secret scanner with one automaton per credential format and one for ordinary strings."""

    formats: dict[str, Automaton]
    ordinary: Automaton

    def bits(self, value: str) -> float | None:
        """Return the best format's log2 likelihood ratio vs. ordinary text, or None if none fits."""
        best_score = max(
            (automaton.log_likelihood(value) for automaton in self.formats.values()),
            default=None,
        )
        if best_score is None or best_score == float("-inf"):
            return None
        return best_score - self.ordinary.log_likelihood(value, _UNSEEN_BITS)

    def _findings(self, matches: list[_Match], min_bits: float) -> list[Finding]:
        """Return findings for one text's rule matches and any candidates that fit a format."""
        findings, covered_end = [], 0
        for kind, start, value, match_start in matches:
            end = start + len(value)
            if kind == FORMAT_KIND and (
                end <= covered_end or _WORD_RUN_PATTERN.fullmatch(value)
            ):
                continue
            bits = self.bits(value)
            if kind != FORMAT_KIND or (bits is not None and bits >= min_bits):
                findings.append(Finding(kind, start, end, bits, match_start))
                covered_end = max(covered_end, end)
        return findings

    def scan(self, docs: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
        """Add or replace ``secrets``, an array of structs with the fields of ``Finding``.

        Offsets are in code points, end exclusive. Every rule match is reported. A candidate is
        reported as ``format`` if it scores at least ``min_bits``, is not a word sequence, and extends
        past earlier findings. Null text has no findings. All rows and other columns are preserved.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._findings(matches, min_bits) for matches in _find_matches(texts)],
                _FINDINGS_TYPE,
            )

        fields = "kind: string, start: bigint, end: bigint, bits: double, match_start: bigint"
        return docs.withColumn(
            "secrets", map_texts(scan_batch, f"array<struct<{fields}>>")
        )

    def redact(
        self, docs: DataFrame, mask: str = "[SECRET]", min_bits: float = MIN_BITS
    ) -> DataFrame:
        """Replace each secret that ``scan`` finds in ``text`` with ``mask``, merging overlaps.

        Null text stays null. All rows and other columns are preserved.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            findings_by_row = (
                self._findings(matches, min_bits) for matches in _find_matches(texts)
            )
            masked_texts = [
                _mask_findings(text.as_py(), findings, mask) if findings else None
                for text, findings in zip(texts, findings_by_row)
            ]
            return pa.array(masked_texts, pa.string())

        return docs.withColumn(
            "text", F.coalesce(map_texts(redact_batch, "string"), "text")
        )


def learn_formats(
    examples: DataFrame, max_examples: int = 500, max_length: int = 128
) -> SecretScanner:
    """Infer one automaton per ``label`` from ``value``, with ``ORDINARY_LABEL`` as the baseline.

    For each label, at most ``max_examples`` distinct values of up to ``max_length`` characters are
    sampled by hash. Prefix tree counts are aggregated in Spark. Nulls are ignored, and with no
    examples the scanner reports only rule matches.
    """
    valid_df = (
        examples.select("label", "value")
        .dropna()
        .filter(F.length("value") <= max_length)
    )
    sampled_df = top_n_per_key(
        valid_df.distinct(), ["label"], [F.xxhash64("value")], max_examples
    )
    char_classes = F.translate(
        "value", "".join(CHAR_TO_CLASS), "".join(CHAR_TO_CLASS.values())
    )
    positions_df = sampled_df.select(
        "*",
        char_classes.alias("shape"),
        F.expr("explode(sequence(0, length(value))) AS at"),
    )
    grouped_by_edge = positions_df.groupBy(
        "label", F.expr("left(shape, at)"), F.expr("substring(value, at + 1, 1)")
    )
    prefix_trees = {ORDINARY_LABEL: []}
    for label, *edge in grouped_by_edge.count().collect():
        prefix_trees.setdefault(label, []).append(edge)
    ordinary = Automaton(prefix_trees.pop(ORDINARY_LABEL))
    return SecretScanner(
        {label: Automaton(tree) for label, tree in prefix_trees.items()}, ordinary
    )
