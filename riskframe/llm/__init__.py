"""Training-data operators over text corpora: language identification, exact
and near-duplicate removal, benchmark decontamination, personal-data spans,
quality scores, tokenizing, token files and web archives.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a folder of tables.  Python functions of this package travel
with their tasks, so executors need numpy, pyarrow and pandas but not the
package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
