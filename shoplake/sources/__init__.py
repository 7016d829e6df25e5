"""Sources and sinks: table folders, topic dumps, text logs and the job sinks."""
