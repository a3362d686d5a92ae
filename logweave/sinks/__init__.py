"""Writers: text reports in fixed layouts and file maintenance jobs."""
