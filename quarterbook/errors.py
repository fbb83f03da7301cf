"""Job errors that the user can fix. All of them leave the store unchanged."""


class JobError(Exception):
    """A job cannot run as requested."""


class SetupError(JobError):
    """A required location or setting is missing."""


class MissingColumnsError(JobError):
    """A table is missing required columns."""


class ConcurrentWriteError(JobError):
    """Another job committed first. This job can be retried."""
