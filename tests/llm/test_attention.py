"""Windowed scoring against a direct computation for each position."""

import numpy as np

from sensorcast.llm import attention


def test_scores_are_normalised_and_do_not_depend_on_neighbours():
    r = np.random.default_rng(0)
    n = 5
    model = attention.Attention.start(r.standard_normal((n + 1, n)))
    lengths = np.array([1, 3, 70, 200])
    classes = r.integers(0, n - 1, lengths.sum())
    classes[np.cumsum(lengths) - 1] = n - 1
    together = attention.text_scores(model, classes, lengths)
    alone = [attention.text_scores(model, c, np.array([len(c)]))[0] for c in np.split(classes, np.cumsum(lengths)[:-1])]
    np.testing.assert_allclose(together, alone, rtol=1e-5)
    # all texts of one token, whatever it is, share the probability
    single = attention.text_scores(model, np.arange(n), np.ones(n, int))
    np.testing.assert_allclose(np.exp(single).sum(), 1, rtol=1e-5)


def test_training_lowers_the_loss():
    n = 6
    classes = np.tile([0, 1, 2, 3, 4, 5], 400)  # a cycle that the start does not know
    texts = attention.Texts(classes, np.full(40, 60), n)
    text, at = attention.windows(texts.lengths)
    trainer = attention.Trainer(attention.Attention.start(np.zeros((n + 1, n))))
    before = attention.text_scores(trainer.model, classes, texts.lengths).sum()
    for _ in range(50):
        trainer.step(*texts.windows(text, at))
    assert attention.text_scores(trainer.model, classes, texts.lengths).sum() > before / 3


def test_extreme_weights_still_give_probabilities():
    model = attention.Attention.start(np.zeros((5, 4)))
    model.query[:], model.key[:] = 30, -30
    assert np.isfinite(attention.text_scores(model, np.array([0, 1, 2, 3]), np.array([4]))).all()
