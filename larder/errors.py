"""Validation errors that jobs raise before modifying any data."""


class MissingColumnsError(ValueError):
    """A table or file header is missing columns required by the dataset spec."""


class DuplicateRunError(ValueError):
    """The run id is already recorded, meaning the run has completed."""


class TrainingDataError(ValueError):
    """The training data has too few rows, too little variation or missing values."""


class StaleRunError(ValueError):
    """An interrupted run cannot resume because its mart has since been modified."""
