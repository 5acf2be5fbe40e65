"""Read-only views, reports and audits: functions that take a ``Hotel`` and return a DataFrame."""
