"""Sources and sinks: the webhook log, the stored tables and the BI export."""
