"""Sources and sinks: table readers, the message stream, exports, JDBC and Kafka."""
