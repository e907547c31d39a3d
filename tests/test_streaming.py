"""Streaming totals end equal to the batch jobs, and resume without recounting."""

import os
import shutil
import tempfile

from creditlens.plans import feedback
from creditlens.sources import read_table
from creditlens.sources.tables import stream_path
from creditlens.streaming import feedback as stream
from tests.conftest import normalise


def _staged_copy(spark, data_dir, parts):
    """The feedback log split into ``parts`` files, late lines shuffled into other files."""
    folder = tempfile.mkdtemp(prefix="feedback-stream-")
    lines = read_table(spark, data_dir, "feedback_lines")
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        lines.where((lines.line_no * 7919) % parts == i).write.parquet(p)
        paths.append(p)
    return folder, paths


def test_emotion_totals_stream_resumes_and_matches_batch(spark, sf01):
    folder, paths = _staged_copy(spark, sf01, 3)
    inbox = tempfile.mkdtemp(prefix="feedback-inbox-")
    state = tempfile.mkdtemp(prefix="feedback-state-")
    lex = read_table(spark, sf01, "emotion_lexicon")
    ckpt, out = os.path.join(state, "ckpt"), os.path.join(state, "out")
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(inbox, f"{i}-{f}"))
        # A new query object each time: state comes back from the checkpoint.
        lines = stream.read_feedback_stream(spark, inbox)
        got = stream.emotion_totals_stream(spark, lines, lex, ckpt, out)
    want = feedback.feedback_emotion_report(spark, sf01)
    assert normalise(got.collect()) == normalise(want.collect())
    shutil.rmtree(folder)
    shutil.rmtree(inbox)
    shutil.rmtree(state)


def test_word_counts_stream_matches_batch(spark, sf01):
    got = stream.feedback_word_counts_stream(spark, sf01)
    want = feedback.feedback_word_counts(spark, sf01)
    assert normalise(got.collect()) == normalise(want.collect())


def test_stream_path_reads_a_folder_table(spark, sf01):
    folder = tempfile.mkdtemp(prefix="feedback-folder-")
    lines = read_table(spark, sf01, "feedback_lines")
    lines.repartition(3).write.parquet(os.path.join(folder, "feedback_lines.parquet"))
    state = tempfile.mkdtemp(prefix="feedback-count-")
    q = (
        stream.read_feedback_stream(spark, stream_path(folder, "feedback_lines"))
        .groupBy().count()
        .writeStream.outputMode("complete").format("memory").queryName("folder_table_rows")
        .option("checkpointLocation", os.path.join(state, "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.table("folder_table_rows").collect()[0][0] == lines.count()
    shutil.rmtree(folder)
    shutil.rmtree(state)


def test_stream_jobs_count_lines_that_arrive_later_once(spark, sf01, tmp_path):
    for name in ("contraction_map", "stop_words", "emotion_lexicon"):
        read_table(spark, sf01, name).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = read_table(spark, sf01, "feedback_lines")
    for part in range(2):
        lines.where(lines.line_no % 2 == part).write.mode("append").parquet(f"{tmp_path}/feedback_lines.parquet")
        words = stream.feedback_word_counts_stream(spark, str(tmp_path))
        emotions = stream.feedback_emotions_stream(spark, str(tmp_path))
    assert normalise(words.collect()) == normalise(feedback.feedback_word_counts(spark, sf01).collect())
    assert normalise(emotions.collect()) == normalise(feedback.feedback_emotion_report(spark, sf01).collect())
