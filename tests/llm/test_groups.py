"""Tests for excluding rows by id."""

import pytest

from tests.support import collect_sorted_rows
from unspent.llm.groups import exclude_ids

IDS = [-(2**63), *range(-130, 130), 2**63 - 1]


@pytest.mark.parametrize(("most_words", "is_shuffled"), [(100, False), (2, True)])
def test_excludes_only_given_ids_and_avoids_shuffle_when_bitmap_fits(
    frame_of, capsys, most_words, is_shuffled
):
    excluded_ids = {*IDS[::3], -65, -1, 63, 64}
    docs = frame_of(documents=[(doc_id, "text") for doc_id in (None, *IDS)])
    excluded_df = frame_of(
        documents=[
            (doc_id, None) for doc_id in (None, 999, *excluded_ids, *excluded_ids)
        ]
    )

    result_df = exclude_ids(docs, excluded_df, "doc_id", most_words)

    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df, "doc_id") == [
        (None,),
        *((n,) for n in IDS if n not in excluded_ids),
    ]
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
