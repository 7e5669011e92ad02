"""Operators that turn crawled pages and documents into training data for language models.

``html_extraction``   main-content extraction, using the containers common to each host's pages
``url_filter``        allowlist and blocklist rules, backed by a character n-gram classifier
``licenses``          detection of licence notices and identifier tags, classified by permissiveness
``toxicity``          calibrated nearest-neighbour voting over labelled examples
``quality``           weak supervision: rule accuracies learned from their agreement, without labels
``simhash``           near-duplicate document clustering
``language_model``    log-probabilities under a log-bilinear model trained on the corpus
``graph_index``       approximate nearest-neighbour search over embeddings
``bpe``               BPE encoding and decoding, using a table of distinct words
``packing``           bin packing of token chunks into as few fixed-length sequences as possible
``jobs``              jobs that apply these operators to a directory of corpus tables

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value to ship them with the tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
