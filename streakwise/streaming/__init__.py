"""The streaming session job (``session_job``) and its sinks (``sinks``)."""
