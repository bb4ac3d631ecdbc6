-- Lateness and shortfall per loan, where the built-in marts stop at the customer.
select sk_id_curr,
       sk_id_prev,
       count(*) as payment_count,
       sum(collection_event_flag) as late_payment_count,
       max(late_days) as worst_delay_days,
       sum(payment_gap) as shortfall
from fact_collection_event
where sk_id_curr is not null and sk_id_prev is not null
group by sk_id_curr, sk_id_prev
