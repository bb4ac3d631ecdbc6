-- The loans with a shortfall of the customers whom the queue sends to the legal channel.
select loans.*
from mart_loan_arrears as loans
left semi join mart_contact_priority as queue
  on queue.sk_id_curr = loans.sk_id_curr and queue.channel_recommendation = 'legal'
where loans.shortfall > 0
