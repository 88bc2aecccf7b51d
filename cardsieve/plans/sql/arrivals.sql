SELECT seq, topic_partition, payload, date_trunc('second', make_timestamp(epoch_us(arrival_ts))) AS arrived
FROM pos_messages
