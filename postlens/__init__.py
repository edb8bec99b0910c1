"""postlens: Spark-native analytics over archives of collected social-media posts.

Every operator is a plain ``DataFrame -> DataFrame`` function that works on many
searches ("datasets") at once, keyed by ``dataset_id``. Storage, clocks and seeds
are always passed in, so the same plan runs unchanged on a laptop or a cluster.
"""

from postlens.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
