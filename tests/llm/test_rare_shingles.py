import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from coterie.llm import rare_shingles
from coterie.llm.hyperminhash import shingle_sets
from coterie.sources.checkpoints import checkpoint
from coterie.sources.tables import create_report_df
from tests.folders import to_multiset

# Synthetic pages with a shared 60-number template and overlapping suffixes.
PAGES = [
    " ".join(map(str, [*range(60), *range(100 + 7 * n, 105 + 7 * n + n % 23)]))
    for n in range(200)
]


def brute_force_rare_shingles(texts):
    shingles_by_text = [
        shingle_sets(pa.array([text]), 2).values.view(np.int64).tolist()
        for text in texts
    ]
    doc_freq = Counter(shingle for shingles in shingles_by_text for shingle in shingles)
    inverted_index = defaultdict(dict)
    for text_id, shingles in enumerate(shingles_by_text):
        prefix = sorted(shingles, key=lambda shingle: (doc_freq[shingle], shingle))[
            : len(shingles) // 5 + 1
        ]
        for position, shingle in enumerate(prefix):
            inverted_index[shingle][text_id] = position <= len(shingles) - math.ceil(
                8 * len(shingles) / 9
            )
    candidates = {
        shingle: postings
        for shingle, postings in inverted_index.items()
        if len(postings) > 1 and any(postings.values())
    }
    return [
        (n, shingle, in_index_prefix, min(postings))
        for shingle, postings in candidates.items()
        for n, in_index_prefix in postings.items()
    ]


def test_template_shingles_are_preaggregated_per_block_and_prefixes_stay_exact(
    spark, monkeypatch
):
    shuffled_counts = []
    map_tiles = rare_shingles.map_tiles

    def spy_map_tiles(df, keys, *args):
        if keys == ["shard"]:
            shuffled_counts.append(df.selectExpr("sum(size(shingles))").first()[0])
        return map_tiles(df, keys, *args)

    monkeypatch.setattr(rare_shingles, "map_tiles", spy_map_tiles)
    monkeypatch.setattr(rare_shingles, "BLOCK_SHINGLES", 4000)
    texts = checkpoint(
        create_report_df(spark, enumerate(PAGES), "text_id BIGINT, text STRING")
    )
    candidates_df = rare_shingles.find_candidate_shingles(texts, 2, 0.8).frame
    assert to_multiset(
        candidates_df.select("text_id", "shingle", "leads", "first_id")
    ) == to_multiset(brute_force_rare_shingles(PAGES))
    assert shuffled_counts[0] < sum(len(page.split()) for page in PAGES) / 4


def test_disjoint_texts_have_no_candidate_shingles(spark):
    texts = checkpoint(
        create_report_df(
            spark, enumerate(["1 2 3", "4 5 6", ""]), "text_id BIGINT, text STRING"
        )
    )
    assert rare_shingles.find_candidate_shingles(texts, 2, 0.8).n_rows == 0
