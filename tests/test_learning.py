"""Models are evaluated on held-out orders: better than chance, and the split is stable."""

import pytest
from marketmart.plans import learning


@pytest.mark.parametrize("job", [learning.review_score_model, learning.late_delivery_model])
def test_model_beats_chance_on_held_out_orders(spark, sf001, job):
    m = job(spark, sf001).first()
    assert m.train_rows > 0 and m.test_rows > 0
    assert 0.0 < m.test_positive_rate < 1.0
    assert m.test_auc > 0.55, m
