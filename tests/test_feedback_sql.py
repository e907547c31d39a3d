"""Feedback text and emotion jobs against DuckDB reference queries."""

import pytest

from creditlens.plans import feedback
from tests.conftest import assert_same, duck

CASES = [
    (feedback.feedback_contractions_expanded, feedback.FEEDBACK_CONTRACTIONS_EXPANDED_SQL),
    (feedback.feedback_symbols_replaced, feedback.FEEDBACK_SYMBOLS_REPLACED_SQL),
    (feedback.feedback_clean_text, feedback.FEEDBACK_CLEAN_TEXT_SQL),
    (feedback.feedback_tokens, feedback.FEEDBACK_TOKENS_SQL),
    (feedback.feedback_word_counts, feedback.FEEDBACK_WORD_COUNTS_SQL),
    (feedback.feedback_term_report, feedback.FEEDBACK_TERM_REPORT_SQL),
    (feedback.feedback_cloud_terms, feedback.FEEDBACK_CLOUD_TERMS_SQL),
    (feedback.comment_emotions, feedback.COMMENT_EMOTIONS_SQL),
    (feedback.feedback_emotion_report, feedback.FEEDBACK_EMOTION_REPORT_SQL),
    (feedback.feedback_daily_emotions, feedback.FEEDBACK_DAILY_EMOTIONS_SQL),
    (feedback.polarity_terms, feedback.POLARITY_TERMS_SQL),
    (feedback.feedback_phrases, feedback.FEEDBACK_PHRASES_SQL),
    (feedback.rising_complaints, feedback.RISING_COMPLAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
