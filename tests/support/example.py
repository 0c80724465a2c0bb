"""Synthetic test data: eight claims and their invoices, whose expected results were calculated by hand."""

CLAIMS_CSV = '''\
claim_id,patient_id,date_of_service,charges_amount,benefit_amount,claim_status,provider_name,insurance_company
C000001,P0001,2024-01-05,200.00,150.00,Approved,Alpha,North
C000002,P0001,2024-01-06,1500.00,1000.00,Approved,Beta,North
C000003,P0002,2024-02-01,500.00,400.00,Pending,Gamma,South
C000004,P0002,2024-02-29,3000.00,2500.00,Approved,Delta,South
C000005,P0003,2024-03-01,1.00,0.30,Approved,Alpha,North
C000006,P0003,2024-03-02,100.00,0.00,Denied,Epsilon,East
C000007,P0004,2024-03-03,100.00,80.00,Denied,"A&B <Care>, ""Inc""",East
C000008,P0004,2024-03-04,100.00,60.00,Pending,Zeta,East
'''

INVOICES_CSV = """\
invoice_id,claim_id,type_of_bill,transaction_value,invoice_date,payment_status,payment_method
I0000001,C000001,fee,100.00,2024-01-10,Paid,Giro
I0000002,C000001,procedure payment,50.00,2024-01-11,Pending,Card
I0000003,C000002,fee,2000.00,2024-01-20,Paid,Giro
I0000004,C000002,fee,234.50,2024-01-21,Paid,Giro
I0000005,C000003,procedure payment,300.00,2024-02-10,Paid,Card
I0000006,C000003,fee,-50.00,2024-02-11,Paid,Card
I0000007,C000005,fee,0.10,2024-03-05,Paid,Giro
I0000008,C000005,fee,0.20,2024-03-06,Paid,Giro
I0000009,C000007,fee,80.01,2024-03-10,Overdue,Card
I0000010,C000007,fee,0.00,2024-03-11,Paid,Card
I0000011,C000008,fee,,2024-03-12,Pending,Giro
I0000012,C999999,fee,75.00,2024-03-13,Paid,Giro
"""
