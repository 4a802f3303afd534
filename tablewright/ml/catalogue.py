"""Registry of classifiers by name, with their default hyperparameters."""

from functools import partial

from tablewright.ml.base import Learner
from tablewright.ml.bayes import NaiveBayes
from tablewright.ml.linear import KernelSvm, LogisticRegression, NeuralNetwork
from tablewright.ml.neighbours.voting import KNeighboursClassifier
from tablewright.ml.trees.adaptive import AdaBoost
from tablewright.ml.trees.boosting import Booster
from tablewright.ml.trees.categories import CategoryBooster
from tablewright.ml.trees.forest import RandomForest

DEFAULT_MODEL = "RFC"

# Maps each model's short name to its learner and default hyperparameters.
MODELS = {
    "XGB": partial(
        Booster,
        rounds=100,
        max_depth=6,
        learning_rate=0.4,
        row_share=0.8,
        trees_per_round=4,
        min_gain=0.5,
        l2_penalty=1.0,
        base_score=0.5,
    ),
    "GBC": partial(
        Booster,
        rounds=100,
        max_depth=8,
        learning_rate=0.1,
        row_share=0.25,
        feature_share=0.15,
        min_leaf=16,
        min_curvature=0.0,
        l2_penalty=0.0,
        takes_missing=False,
    ),
    "RFC": partial(
        RandomForest, trees=50, max_depth=24, max_features=0.25, min_split=4
    ),
    "ETC": partial(
        RandomForest,
        trees=100,
        max_depth=None,
        max_features=0.4,
        min_split=16,
        min_leaf=5,
        bootstrap=True,
        random_cuts=True,
    ),
    "ABC": AdaBoost,
    "DTC": partial(
        RandomForest, trees=1, max_depth=None, max_features=1.0, min_split=2
    ),
    "KNC": KNeighboursClassifier,
    "LR": LogisticRegression,
    "MNB": NaiveBayes,
    "MLP": NeuralNetwork,
    "SVC": KernelSvm,
    "CAT": CategoryBooster,
}

# Models that treat every feature as numeric and need no feature metadata.
GENERAL_MODELS = tuple(name for name in MODELS if name != "CAT")

# Models sensitive to feature scale, where a date in epoch nanoseconds would dominate the other features.
SIZE_SENSITIVE = ("KNC", "LR", "MNB", "MLP", "SVC")

# Hyperparameter search space for random forests. A max_depth of None means unlimited.
FOREST_SEARCH_SPACE = {
    "trees": [1, 223, 445, 667, 889, 1111, 1333, 1555, 1777, 2000],
    "max_depth": [1, 23, 45, 67, 89, 111, 133, 155, 177, 200, None],
    "max_features": ["auto", "sqrt"],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
    "bootstrap": [True, False],
}

# Default hyperparameter search space for each learner type.
SEARCH_SPACES = {
    RandomForest: FOREST_SEARCH_SPACE,
    Booster: {
        "max_depth": [3, 4, 6, 8],
        "learning_rate": [0.05, 0.1, 0.2, 0.4],
        "row_share": [0.6, 0.8, 1.0],
    },
    CategoryBooster: {
        "max_depth": [4, 6],
        "learning_rate": [0.05, 0.1, 0.2],
        "smoothing": [1.0, 10.0],
    },
    AdaBoost: {"rounds": [25, 50, 100, 200]},
    KNeighboursClassifier: {"count": [1, 3, 5, 9, 15, 25]},
    LogisticRegression: {"penalty": [0.01, 0.1, 1.0, 10.0, 100.0]},
    NaiveBayes: {"smoothing": [0.01, 0.1, 1.0, 10.0]},
    NeuralNetwork: {"hidden_units": [25, 50, 100], "iterations": [20, 40, 80]},
    KernelSvm: {"penalty": [0.1, 1.0, 10.0]},
}


def get_search_space(learner: Learner) -> dict[str, list]:
    if type(learner) not in SEARCH_SPACES:
        raise ValueError(
            f"a {type(learner).__name__} has no usual settings to search; pass a space of your own"
        )
    return SEARCH_SPACES[type(learner)]


def create_learner(name: str, **settings) -> Learner:
    """Create the named classifier, with ``settings`` overriding its default hyperparameters."""
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; the models are {', '.join(MODELS)}")
    return MODELS[name](**settings)


def as_learner(model: str | Learner) -> Learner:
    return create_learner(model) if isinstance(model, str) else model
