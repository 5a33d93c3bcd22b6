"""Unsupervised Fellegi-Sunter weights for linking encoded registers.

Candidate pairs share the blocking attribute's code; the blocking attribute's
own weights come from pairs that share another one's.  Their agreement
patterns on the other attributes are counted exactly and without listing
pairs (``operators.patterns``); expectation-maximisation under conditional
independence then fits, per attribute, m = P(agree | match) and
u = P(agree | non-match), and the match share.  The fit runs on at most
2^k pattern counts (k compared attributes), whatever the size of the
registers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.operators.patterns import exact_pattern_counts, subset_pair_counts
from veilink.plans.link import register_codes
from veilink.sources.storage import stored
from veilink.sources.tables import as_text, load_table

WEIGHT_SCHEMA = (
    "attribute string, m_probability double, u_probability double, agreement_weight double, "
    "disagreement_weight double, match_share double, candidate_pairs bigint, iterations int"
)


def fit_weights(patterns: dict[int, int], width: int, tol: float = 1e-10) -> tuple[list[float], list[float], float, int]:
    """EM for a two-class mixture of independent Bernoulli agreements, run until nothing moves by ``tol``."""
    total = sum(patterns.values())
    m = [0.9] * width
    u = [0.1] * width
    p = 0.1
    it = 0
    eps = 1e-12
    while True:
        it += 1
        w_m = [0.0] * width
        w_u = [0.0] * width
        s_m = 0.0
        for s, n in patterns.items():
            if n <= 0:
                continue
            lm, lu = p, 1 - p
            for i in range(width):
                agree = s >> i & 1
                lm *= m[i] if agree else 1 - m[i]
                lu *= u[i] if agree else 1 - u[i]
            g = lm / (lm + lu) if lm + lu > 0 else 0.0
            s_m += g * n
            for i in range(width):
                if s >> i & 1:
                    w_m[i] += g * n
                    w_u[i] += (1 - g) * n
        new_p = s_m / total if total else 0.0
        new_m = [min(1 - eps, max(eps, w_m[i] / s_m)) if s_m else m[i] for i in range(width)]
        new_u = [min(1 - eps, max(eps, w_u[i] / (total - s_m))) if total - s_m else u[i] for i in range(width)]
        delta = max([abs(new_p - p)] + [abs(x - y) for x, y in zip(new_m + new_u, m + u)])
        m, u, p = new_m, new_u, new_p
        if delta < tol:
            break
    return m, u, p, it


def block_weights(codes_a: DataFrame, codes_b: DataFrame, block: str, compare: Sequence[str]) -> list[tuple]:
    """Rows of ``WEIGHT_SCHEMA`` for ``compare``, fitted on the pairs that agree on ``block``."""
    counts = {r["mask"]: int(r["N"]) for r in subset_pair_counts(codes_a, codes_b, [block], compare).collect()}
    patterns = exact_pattern_counts(counts, len(compare))
    m, u, p, it = fit_weights(patterns, len(compare))
    return [
        (a, m[i], u[i], math.log2(m[i] / u[i]), math.log2((1 - m[i]) / (1 - u[i])), p, counts.get(0, 0), it)
        for i, a in enumerate(compare)
    ]


def match_weights(
    reg_a: DataFrame,
    reg_b: DataFrame,
    block: str = "last_name",
    attributes: Sequence[str] = ATTRIBUTES,
    id_col: str = ID_COLUMN,
    second_block: str = "first_name",
) -> DataFrame:
    """Per attribute: m, u, log2 agreement and disagreement weights.

    All are fitted on pairs that agree on ``block``, but for ``block`` itself,
    which is fitted on pairs that agree on ``second_block``.
    """
    if second_block == block:
        raise ValueError("an attribute's weights need pairs that agree on another attribute")
    ca, cb = (stored(register_codes(reg, attributes, id_col).select(*attributes), "codes") for reg in (reg_a, reg_b))
    own = block_weights(ca, cb, second_block, [a for a in attributes if a != second_block])
    rows = [r for r in own if r[0] == block] + block_weights(ca, cb, block, [a for a in attributes if a != block])
    return reg_a.sparkSession.createDataFrame(rows, WEIGHT_SCHEMA)


def run_probabilistic_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    return match_weights(as_text(load_table(spark, folder, "register_a")), as_text(load_table(spark, folder, "register_b")))
