"""Table, text and topic sources, landing and publishing."""
from tallyline.sources.tables import (RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA,
                                      distinct_records, keyed_records,
                                      read_records,
                                      first_text_lines, read_register, read_register_text,
                                      read_table)
from tallyline.sources.topics import (decode_kafka_records, kafka_stream, publish_to_kafka,
                                      publish_to_table, replay_stream)

__all__ = [
    
    "RECORD_COLUMNS", "RECORD_ID", "RECORD_SCHEMA", "distinct_records",
    "first_text_lines", "keyed_records", "read_records", "read_register", "read_register_text", "read_table",
    "decode_kafka_records", "kafka_stream", "publish_to_kafka", "publish_to_table",
    "replay_stream",
]
