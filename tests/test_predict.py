import os

from feedledger.plans.common import FeedTables
from feedledger.plans.marts_jobs import Warehouse
from feedledger.plans.predict_jobs import closure_examples, held_out_auc


def test_closure_model_beats_chance_on_held_out_postings(spark, data_root):
    # The held-out fifth needs a few hundred postings for a stable estimate.
    t = FeedTables(spark, os.path.join(data_root, "sf0.1"))
    wh = Warehouse(t)
    instants = [p.pulled_at for p in t.loaded_pulls[:-14]]
    examples = t.materialize("examples", closure_examples(wh.versions, instants))
    labels = {r.label for r in examples.select("label").distinct().collect()}
    assert labels == {0.0, 1.0}
    auc = held_out_auc(examples)
    print("held-out AUC", auc)
    assert auc > 0.58
