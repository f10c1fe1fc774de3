"""Kernels that corpus operators run inside Spark tasks, on Arrow batches of bounded size.

The modules are pickled by value, so executors need their third-party dependencies but not this library.
"""

from pyspark import cloudpickle

from reelwise.llm.kernels import arrays, bpe, chat, ngrams, phrases, simhash, warc

for _module in (arrays, bpe, chat, ngrams, phrases, simhash, warc):
    cloudpickle.register_pickle_by_value(_module)
