"""Score documents with a language model trained on the corpus itself.

``attention`` defines the model, ``lexicon`` handles tokenization and the unigram baseline score,
and ``scoring`` runs training and inference on Spark.
"""
