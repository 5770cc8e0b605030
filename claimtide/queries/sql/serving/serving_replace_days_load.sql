select * exclude (file_name, line_no)
from $staged_serving_rows
qualify exported_at = max(exported_at) over (partition by claim_date)
