"""Jobs over a whole table of documents against plain brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from tests.conftest import SMALL
from veilink.llm import quality_rules, simhash

WORD = r"[^\x20\x09-\x0D]+"


def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{SMALL}/documents.parquet").collect()}


def test_quality_statistics_of_all_documents(spark):
    found = {r["doc_id"]: r for r in quality_rules.run_quality_rules(spark, SMALL).collect()}
    documents = texts(spark)
    assert set(found) == set(documents)
    for doc_id, text in documents.items():
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        row = found[doc_id]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want, doc_id
        assert not (failed and row["kept"])


def test_fingerprints_and_groups_of_all_documents(spark):
    documents = texts(spark)
    prints = {}
    for doc_id, text in documents.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
        ones = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * ones[b] > len(hashes))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            near = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if near < group[a]:
                group[a], changed = near, True
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.run_near_duplicates(spark, SMALL).collect()}
    assert found == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
