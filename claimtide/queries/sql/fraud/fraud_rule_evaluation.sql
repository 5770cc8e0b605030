select
    count(*) filter (is_flagged and is_fraud) as true_positives,
    count(*) filter (is_flagged and not is_fraud) as false_positives,
    count(*) filter (not is_flagged and is_fraud) as false_negatives,
    count(*) filter (not is_flagged and not is_fraud) as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_rate
from $fraud_confusion_by_provider
