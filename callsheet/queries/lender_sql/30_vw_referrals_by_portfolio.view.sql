-- Which product portfolios the referred loans come from, by the staging table of applications.
select products.name_portfolio,
       count(*) as loan_count,
       sum(referrals.shortfall) as shortfall
from mart_legal_referrals as referrals
left join (
    select sk_id_prev, min(name_portfolio) as name_portfolio
    from previous_application
    group by sk_id_prev
) as products using (sk_id_prev)
group by products.name_portfolio
