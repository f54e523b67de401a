"""Binary classifiers.

Each estimator is fitted on the feature array and a 0/1 label. Its model adds ``probability`` (of
class 1), ``predicted`` and ``score``, the value by which rows are ranked in a ROC curve. All three
are null if there were no training rows.
"""
