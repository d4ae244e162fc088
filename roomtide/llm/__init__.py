"""Operators that turn raw documents into training data for language models."""

from pyspark import cloudpickle

import roomtide

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(roomtide)
