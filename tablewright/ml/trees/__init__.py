"""Tree models, grown level by level from counts aggregated across all Spark partitions.

MLlib's trees are not used because they lack features these models require: a minimum split size,
random thresholds, missing value support, regularised second-order gains, Tweedie loss and dropout.
They also keep the whole forest in one process, and the size of unpruned trees grows with the data.
"""
