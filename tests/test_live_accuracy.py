"""The joined streams of posts and grades give the figures of the batch job, also after a restart."""

import os

from pyspark.sql import functions as F

from moodlens.plans import grades, trust
from moodlens.streaming.accuracy import stream_live_accuracy
from moodlens.streaming.jobs import StreamRun
from test_streaming import land, publish


def test_restarted_join_equals_the_batch(spark, sf0001, tmp_path):
    files, landing = land(sf0001, str(tmp_path), 3), str(tmp_path / "tweets.parquet")
    publish(files[:1], landing)
    run = StreamRun.at(spark, str(tmp_path / "run"), max_files_per_trigger=1)
    early = stream_live_accuracy(spark, str(tmp_path), run).agg(F.sum("n_graded")).first()[0]
    publish(files[1:], landing, start=10)
    got = stream_live_accuracy(spark, str(tmp_path), run).agg(F.sum("n_graded"), F.sum("n_nb_correct"), F.sum("n_nlp_correct")).first()
    batch = grades.nb_grades_evaluation(spark, sf0001).agg(F.sum("n_graded"), F.sum("n_correct")).first()
    assert (got[0], got[1]) == tuple(batch) and early < got[0]
    lead = trust.scorer_lead(spark, sf0001).where("topic is null").first()["lead"]
    assert abs((got[1] - got[2]) / got[0] - lead) < 1e-9
    assert os.path.isdir(run.output)
