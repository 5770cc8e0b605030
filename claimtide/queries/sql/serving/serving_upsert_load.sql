select * exclude (file_name, line_no)
from $staged_serving_rows
qualify
    row_number() over (partition by provider_id, claim_date order by exported_at desc, file_name desc, line_no desc) = 1
